WITH offered AS (
    SELECT *, coalesce(nullif(cell['symbol'], ''), tokens[1]) AS symbol,
           coalesce(nullif(cell['timeframe'], ''), tokens[2]) AS timeframe
    FROM $lines
    WHERE path LIKE 'staged/%' AND ts IS NOT NULL AND numbers_sound
)
SELECT symbol, timeframe, ts, coalesce(nullif(cell['asset_class'], ''), 'N/A') AS asset_class,
       coalesce(nullif(cell['index_membership'], ''), 'N/A') AS index_membership, open, high, low, close,
       CAST(coalesce(trunc(volume), 0) AS BIGINT) AS volume, $number(cell['adjClose']) AS adj_close,
       $number(cell['vwap']) AS vwap, coalesce(nullif(cell['data_source'], ''), 'FMP') AS data_source
FROM offered
ANTI JOIN $stored USING (symbol, timeframe, ts)
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY path, line) = 1
