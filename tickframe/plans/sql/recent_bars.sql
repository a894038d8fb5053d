SELECT symbol, timeframe,
       CAST(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts DESC) AS INTEGER) AS recency,
       ts, open, high, low, close, volume
FROM $bars
QUALIFY recency <= 30
