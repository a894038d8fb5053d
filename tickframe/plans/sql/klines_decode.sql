SELECT symbol, timeframe, ts, open, high, low, close, volume, count(*) OVER bar AS copies
FROM $fetched
WHERE endpoint = 'klines' AND timeframe IS NOT NULL AND ts IS NOT NULL
WINDOW bar AS (PARTITION BY symbol, timeframe, ts)
QUALIFY row_number() OVER (bar ORDER BY response_id, "position") = 1
