SELECT arrival, exchange, symbol, event_ts AS ts, seq, bids[1].price AS best_bid, asks[1].price AS best_ask,
       CASE WHEN best_bid > 0 AND best_ask > 0 THEN (best_bid + best_ask) / 2 END AS mid_price,
       (best_ask - best_bid) / mid_price * 10000 AS spread_bps
FROM $books
