SELECT symbol, timeframe, ts, coalesce(nullif(asset_class, ''), 'N/A') AS asset_class,
       coalesce(nullif(index_membership, ''), 'N/A') AS index_membership, open, high, low, close, volume, adj_close,
       vwap, returns, log_returns, coalesce(nullif(data_source, ''), 'FMP') AS data_source
FROM (
    SELECT * FROM $listed_bars
    UNION ALL BY NAME
    SELECT path, line, coalesce(nullif(cell['symbol'], ''), tokens[1]) AS symbol,
           coalesce(nullif(cell['timeframe'], ''), tokens[2]) AS timeframe, ts, cell['asset_class'] AS asset_class,
           cell['index_membership'] AS index_membership, open, high, low, close,
           CAST(coalesce(trunc(volume), 0) AS BIGINT) AS volume, $number(cell['adjClose']) AS adj_close,
           $number(cell['vwap']) AS vwap, $number(cell['returns']) AS returns,
           $number(cell['log_returns']) AS log_returns, cell['data_source'] AS data_source
    FROM $lines
    WHERE path LIKE 'staged/%' AND ts IS NOT NULL AND numbers_sound
)
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY path NULLS FIRST, line) = 1
