SELECT * FROM universe QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY entry_id) = 1
