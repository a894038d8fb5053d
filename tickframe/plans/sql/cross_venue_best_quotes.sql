WITH standing AS (
    SELECT moment.event_no, moment.symbol, quote.exchange, CASE WHEN best_bid > 0 THEN best_bid END AS bid,
           CASE WHEN best_ask > 0 THEN best_ask END AS ask
    FROM (
        SELECT event_no, symbol, venue.exchange
        FROM book_events
        JOIN (SELECT DISTINCT symbol, exchange FROM book_events) venue USING (symbol)
    ) moment
    ASOF JOIN $quotes quote
      ON quote.symbol = moment.symbol AND quote.exchange = moment.exchange AND moment.event_no >= quote.event_no
)
SELECT event_no, symbol, CAST(count(*) AS INTEGER) AS venues, max(bid) AS best_bid,
       first(exchange ORDER BY bid DESC, exchange) FILTER (bid IS NOT NULL) AS bid_exchange, min(ask) AS best_ask,
       first(exchange ORDER BY ask, exchange) FILTER (ask IS NOT NULL) AS ask_exchange,
       coalesce(max(bid) > min(ask), false) AS crossed
FROM standing
GROUP BY event_no, symbol
