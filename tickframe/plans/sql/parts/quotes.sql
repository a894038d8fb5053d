SELECT *, (best_ask - best_bid) / mid_price * 10000 AS spread_bps
FROM (
    SELECT *, bids[1].price AS best_bid, asks[1].price AS best_ask,
           CASE WHEN bids[1].price > 0 AND asks[1].price > 0 THEN (bids[1].price + asks[1].price) / 2 END AS mid_price
    FROM book_events
)
