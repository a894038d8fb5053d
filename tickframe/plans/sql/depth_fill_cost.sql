WITH levels AS (
    SELECT event_no, exchange, symbol, side, quantity, (bids[1].price + asks[1].price) / 2 AS mid,
           unnest(IF(side = 'buy', asks, bids)) AS offer, generate_subscripts(IF(side = 'buy', asks, bids), 1) AS place
    FROM book_events, (VALUES ('buy'), ('sell')) sides (side), (VALUES (1), (10), (100)) quantities (quantity)
    WHERE bids[1].price > 0 AND asks[1].price > 0
),
walked AS (
    SELECT *, least(usable, greatest(quantity - coalesce(sum(usable) OVER better, 0), 0)) AS taken
    FROM (SELECT *, IF(offer.price > 0 AND offer.size > 0, offer.size, 0) AS usable FROM levels)
    WINDOW better AS (
        PARTITION BY event_no, side, quantity ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
orders AS (
    SELECT exchange, symbol, side, quantity, sum(usable) AS depth,
           CASE WHEN depth >= quantity - 1e-9
                THEN IF(side = 'buy', 1, -1) * (sum(taken * offer.price) / sum(taken) - mid) / mid * 10000 END AS bps
    FROM walked
    GROUP BY event_no, exchange, symbol, side, quantity, mid
)
SELECT exchange, symbol, side, quantity, count(*) AS quotes, count(bps) AS fills, avg(bps) AS avg_cost_bps,
       max(bps) AS max_cost_bps, avg(depth) AS avg_depth
FROM orders
GROUP BY ALL
