SELECT symbol, ts, close, avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING) AS sma_20,
       avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 49 PRECEDING) AS sma_50
FROM $daily
