SELECT symbol, timeframe, ts, open, high, low, close, volume, ts = max(ts) OVER (PARTITION BY timeframe) AS is_current
FROM $bars
QUALIFY ts = max(ts) OVER (PARTITION BY symbol, timeframe)
