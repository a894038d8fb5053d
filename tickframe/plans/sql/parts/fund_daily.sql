SELECT * FROM daily_bars
WHERE asset_class = 'etf'
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY inserted_at) = 1
