WITH bars AS (
    SELECT * FROM $fetched JOIN $listed USING (symbol)
    WHERE ts IS NOT NULL
      AND list_contains(list_transform(string_split(timeframes, ','), lambda name: trim(name, ' ')), timeframe)
      AND CASE WHEN asset_class = 'crypto' THEN endpoint = 'klines'
               WHEN asset_class IN ('stock', 'etf', 'commodity') THEN endpoint IN ('daily_envelope', 'intraday_list')
          END
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY response_id, "position") = 1
)
SELECT symbol, asset_class, coalesce(index_membership, 'N/A') AS index_membership, ts, timeframe, open, high, low,
       close, CAST(coalesce(trunc(volume), 0) AS BIGINT) AS volume, adj_close, (high + low + close) / 3 AS vwap,
       $series_growth - 1 AS returns, ln($series_growth) AS log_returns,
       CASE WHEN asset_class = 'crypto' THEN 'Binance' ELSE 'FMP' END AS data_source
FROM bars
