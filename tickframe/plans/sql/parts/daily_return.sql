CASE WHEN close > 0 AND lag(close) OVER (PARTITION BY symbol ORDER BY ts) > 0
     THEN close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 END
