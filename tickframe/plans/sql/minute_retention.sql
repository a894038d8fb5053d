SELECT symbol, count(*) - count(kept_ts) AS removed, count(kept_ts) AS kept, min(kept_ts) AS earliest,
       max(kept_ts) AS latest, CAST((epoch_us(latest) - epoch_us(earliest)) // 86400000000 AS INTEGER) AS span_days,
       CAST(sum(volume) FILTER (kept_ts IS NOT NULL) AS BIGINT) AS kept_volume
FROM (SELECT *, CASE WHEN ts >= '2025-06-02' THEN ts END AS kept_ts FROM intraday_bars WHERE timeframe = '1min')
GROUP BY symbol
