SELECT ts, symbol, name AS etf_name, coalesce(index_tracked, '') AS index_tracked,
       coalesce(COLUMNS(['expense_ratio', 'open', 'high', 'low', 'close', 'adj_close']), 0),
       CAST(coalesce(trunc(volume), 0) AS BIGINT) AS volume, coalesce(r, 0) AS daily_return,
       if(count(r) OVER last_20 = 20, stddev_samp(r) OVER last_20 * sqrt(252), 0) AS volatility_20d,
       coalesce(change, 0) AS change, coalesce(change_percent, 0) AS change_percent, coalesce(vwap, 0) AS vwap
FROM funds
JOIN (SELECT *, $daily_return AS r FROM $fetched_funds) USING (symbol)
WINDOW last_20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
