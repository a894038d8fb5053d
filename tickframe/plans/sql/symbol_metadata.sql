SELECT symbol, name, sector, industry, asset_class, index_membership, min(ts) AS data_start_date,
       max(ts) AS data_end_date, count(DISTINCT ts) FILTER (timeframe = '1min') AS total_records_1min,
       count(DISTINCT ts) FILTER (timeframe = '1hour') AS total_records_1hour,
       count(DISTINCT ts) FILTER (timeframe = '1day') AS total_records_1day,
       coalesce(max(ts) >= '2025-07-01', false) AS is_active
FROM $listed
LEFT JOIN (SELECT symbol, timeframe, ts FROM $stored) USING (symbol)
GROUP BY ALL
