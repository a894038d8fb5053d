WITH updates AS (SELECT * FROM $updates WHERE recv_ts <= '2025-07-01 00:30:00')
SELECT exchange, symbol, side, CAST(row_number() OVER ladder AS INTEGER) AS level, price, size, set_by,
       sum(size) OVER ladder AS cumulative_size
FROM $level_spells
WHERE ended_by IS NULL
WINDOW ladder AS (PARTITION BY exchange, symbol, side ORDER BY if(side = 'bid', -price, price))
