WITH counts AS (
    SELECT CASE grouping(symbol, asset_class, timeframe)
               WHEN 7 THEN 'total' WHEN 5 THEN 'asset_class' WHEN 6 THEN 'timeframe'
               WHEN 1 THEN 'symbol_class' ELSE 'symbol_timeframe' END AS level,
           symbol, asset_class, timeframe, count(*) AS records, count(DISTINCT member) AS symbols,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT symbol, symbol AS member, coalesce(asset_class, 'N/A') AS asset_class, timeframe, ts FROM $stored)
    GROUP BY GROUPING SETS ((), (asset_class), (timeframe), (symbol, asset_class), (symbol, timeframe))
)
SELECT level, row_number() OVER (PARTITION BY level ORDER BY records DESC, symbol, asset_class, timeframe) AS rank,
       * EXCLUDE (level)
FROM counts
WHERE records > 0
