SELECT symbol, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 AS INTEGER) AS span_days,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM intraday_bars
WHERE timeframe = '1min'
GROUP BY symbol
