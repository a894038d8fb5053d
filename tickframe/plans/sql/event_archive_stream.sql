SELECT exchange, symbol, CAST(recv_ts AS DATE) AS day, count(*) AS events, min(event_no) AS first_event_no,
       max(event_no) AS last_event_no, max(event_ts) AS last_event_ts, max(recv_ts) AS last_recv_ts,
       CAST(sum(len(bids) + len(asks)) AS BIGINT) AS levels,
       coalesce(sum(list_sum(list_transform(bids || asks, lambda level: level.size))), 0) AS total_size,
       CAST(sum(strlen(raw)) AS BIGINT) AS raw_bytes
FROM book_events
GROUP BY exchange, symbol, day
