SELECT * FROM $stored
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY inserted_at) = 1
