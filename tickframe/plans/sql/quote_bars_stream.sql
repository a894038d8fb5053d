SELECT exchange, symbol, date_trunc('minute', event_ts) AS minute, first(mid_price ORDER BY event_ts, event_no) AS open,
       max(mid_price) AS high, min(mid_price) AS low, last(mid_price ORDER BY event_ts, event_no) AS close,
       count(*) AS quotes, avg(spread_bps) AS avg_spread_bps, count(*) FILTER (spread_bps < 0) AS crossed_quotes
FROM $quotes
WHERE mid_price IS NOT NULL
GROUP BY exchange, symbol, minute
