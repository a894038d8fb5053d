WITH judged AS (
    SELECT *, row_number() OVER loads = 1 AS is_kept, figures IS NOT DISTINCT FROM first(figures) OVER loads AS agrees
    FROM (SELECT *, [open, high, low, close, adj_close]::VARCHAR || volume AS figures FROM $stored)
    WINDOW loads AS (PARTITION BY symbol, timeframe, ts ORDER BY inserted_at)
)
SELECT timeframe, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS rows_before,
       count(*) FILTER (agrees AND NOT is_kept) AS copies, count(*) FILTER (NOT agrees) AS conflicts,
       count(*) FILTER (is_kept) AS rows_after, CAST(sum(volume) FILTER (is_kept) AS BIGINT) AS total_volume,
       sum(close) FILTER (is_kept) AS close_sum
FROM judged
GROUP BY ALL
