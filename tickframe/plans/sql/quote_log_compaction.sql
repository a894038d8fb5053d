SELECT log, day, day < DATE '2025-06-27' AS closed, count(*) AS events, count(DISTINCT event_no) AS distinct_events,
       min(event_no) AS first_event_no, max(event_no) AS last_event_no,
       CAST(sum(strlen(raw)) AS BIGINT) AS raw_bytes, coalesce(sum(bids[1].price), 0) AS bid_sum
FROM (
    SELECT 'quotes' AS log, CAST(event_ts AS DATE) AS day, * FROM book_events
    UNION ALL
    SELECT 'archive', CAST(recv_ts AS DATE), * FROM book_events
)
GROUP BY log, day
