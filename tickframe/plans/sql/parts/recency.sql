row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)
