SELECT symbol, ts,
       CASE WHEN count(r) OVER last_20 = 20 THEN stddev_samp(r) OVER last_20 * sqrt(252) END AS volatility_20d,
       CASE WHEN count(r) OVER last_252 = 252 THEN stddev_samp(r) OVER last_252 * sqrt(252) END AS volatility_252d
FROM $returns
WINDOW last_20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING),
       last_252 AS (PARTITION BY symbol ORDER BY ts ROWS 251 PRECEDING)
