WITH bars AS (
    SELECT * FROM $fetched JOIN $listed USING (symbol)
    WHERE ts IS NOT NULL
      AND list_contains(list_transform(string_split(timeframes, ','), lambda name: trim(name, ' ')), timeframe)
      AND CASE WHEN asset_class = 'crypto' THEN endpoint = 'klines'
               WHEN asset_class IN ('stock', 'etf', 'commodity') THEN endpoint IN ('daily_envelope', 'intraday_list')
          END
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY response_id, "position") = 1
)
SELECT format, symbol, timeframe, asset_class, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(volume) AS total_volume, sum(close) AS close_sum, count(growth) AS with_returns
FROM (SELECT *, $series_growth AS growth FROM bars), (VALUES ('csv'), ('parquet')) formats (format)
GROUP BY ALL
