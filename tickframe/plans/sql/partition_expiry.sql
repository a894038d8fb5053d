SELECT CAST(ts AS DATE) AS day, min(ts) AS min_ts, max(ts) AS max_ts, count(*) AS rows_before,
       max(ts) < '2025-06-02 02:00:00' AS dropped, if(dropped, 0, rows_before) AS rows_after
FROM intraday_bars
WHERE timeframe = '1min'
GROUP BY day
