SELECT format, coalesce(asset_class, 'N/A') AS asset_class, symbol, timeframe, count(*) AS records,
       count(*) - count(close) AS null_closes, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(volume) AS BIGINT) AS total_volume, sum(close) AS close_sum
FROM $stored, (VALUES ('csv'), ('parquet')) formats (format)
GROUP BY ALL
