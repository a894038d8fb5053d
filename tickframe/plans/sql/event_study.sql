SELECT symbol, ts AS event_date, r AS event_return,
       CASE WHEN list_count(earlier) = len(earlier) THEN list_avg(earlier) END AS avg_before,
       CASE WHEN list_count(later) = len(later) THEN list_avg(later) END AS avg_after
FROM (
    SELECT *, list(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier,
           list(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS later
    FROM $returns
)
WHERE abs(r) > 0.03 AND len(later) > 0
