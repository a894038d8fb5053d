WITH rebuilt AS (
    SELECT coalesce(nullif(cell['symbol'], ''), tokens[1]) AS symbol, ts, close, CAST(trunc(volume) AS BIGINT) AS volume
    FROM $lines
    WHERE path LIKE 'history/%' AND ends_with(path, '_ohlcv_5y.csv')
      AND ts IS NOT NULL AND volume IS NOT NULL AND numbers_sound
)
SELECT symbol, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       max(close) FILTER (ts = (SELECT max(ts) FROM rebuilt)) AS latest_close
FROM rebuilt
GROUP BY symbol
