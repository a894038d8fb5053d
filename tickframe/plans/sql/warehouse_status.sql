WITH final_bars AS (
    SELECT * FROM (
        SELECT symbol, timeframe, ts, close FROM $bars
        UNION ALL BY NAME
        SELECT symbol, timeframe, ts, close, response_id, "position" FROM $fetched
        WHERE ts IS NOT NULL AND timeframe IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY response_id NULLS FIRST, "position") = 1
)
SELECT dataset, symbol, feed, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS days, count(*) - count(price) AS unpriced,
       last(price ORDER BY ts, event_no) AS last_price
FROM (
    SELECT 'bars' AS dataset, symbol, timeframe AS feed, ts, close AS price, 0 AS event_no FROM final_bars
    UNION ALL
    SELECT 'quotes', symbol, exchange, ts, mid_price, event_no FROM $quote_rows
)
GROUP BY dataset, symbol, feed
