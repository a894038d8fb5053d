WITH updates AS MATERIALIZED $updates
SELECT u.arrival, u.exchange, u.symbol, u.kind, u.event_ts, u.seq,
       coalesce(list({'price': price, 'size': size} ORDER BY price DESC) FILTER (side = 'bid'), [])[:20] AS bids,
       coalesce(list({'price': price, 'size': size} ORDER BY price) FILTER (side = 'ask'), [])[:20] AS asks,
       CAST(count(*) FILTER (side = 'bid') AS INTEGER) AS bid_levels,
       CAST(count(*) FILTER (side = 'ask') AS INTEGER) AS ask_levels
FROM updates u
LEFT JOIN $level_spells l
  ON l.exchange = u.exchange AND l.symbol = u.symbol
 AND l.set_by <= u.arrival AND u.arrival < coalesce(l.ended_by, 9223372036854775807)
WHERE u.kind <> 'reset'
GROUP BY u.arrival, u.exchange, u.symbol, u.kind, u.event_ts, u.seq
