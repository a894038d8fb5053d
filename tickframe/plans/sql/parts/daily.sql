SELECT * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY inserted_at) = 1
