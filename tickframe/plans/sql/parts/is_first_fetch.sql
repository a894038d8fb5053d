row_number() OVER (PARTITION BY symbol, ts ORDER BY response_id, "position") = 1
