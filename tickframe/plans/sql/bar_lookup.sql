SELECT CAST(row_number() OVER (ORDER BY ts DESC) AS INTEGER) AS rank, symbol, timeframe, ts, open, high, low, close,
       volume
FROM $bars
WHERE symbol = 'SPY' AND timeframe = '1min' AND ts BETWEEN '2025-06-01' AND '2025-06-30 23:59:00'
QUALIFY rank <= 100
