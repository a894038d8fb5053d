-- Each level that the table `updates` sets, standing from `set_by` until it is set again or its book is replaced.
WITH sides AS (
    SELECT arrival, exchange, symbol, kind, unnest(['bid', 'ask']) AS side, unnest([bids, asks]) AS levels,
           min(CASE WHEN kind <> 'delta' THEN arrival END) OVER (
               PARTITION BY exchange, symbol ORDER BY arrival ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS replaced
    FROM updates
),
mentions AS (
    SELECT *
    FROM (SELECT * EXCLUDE (levels), unnest(levels, recursive := true), generate_subscripts(levels, 1) AS n FROM sides)
    QUALIFY row_number() OVER (PARTITION BY arrival, side, price ORDER BY n DESC) = 1
)
SELECT exchange, symbol, side, price, size, arrival AS set_by,
       least(replaced, lead(arrival) OVER (PARTITION BY exchange, symbol, side, price ORDER BY arrival)) AS ended_by
FROM mentions
QUALIFY kind <> 'delta' OR size <> 0
