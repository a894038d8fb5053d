WITH marked AS (
    SELECT *, epoch_us(recv_ts) - lag(epoch_us(recv_ts)) OVER book > 60000000 AS resumes
    FROM book_events
    WINDOW book AS (PARTITION BY exchange, symbol ORDER BY recv_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY exchange, symbol ORDER BY recv_ts) AS session FROM marked
)
SELECT exchange, symbol, min(recv_ts) AS session_start, max(recv_ts) AS session_end, count(*) AS events,
       count(*) FILTER (epoch_us(recv_ts) - epoch_us(event_ts) > 5000000) AS late_events,
       count(*) FILTER (len(bids) = 0 OR len(asks) = 0) AS empty_books
FROM numbered
GROUP BY exchange, symbol, session
