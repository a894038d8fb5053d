SELECT symbol, ts, open, high, low, close, volume FROM $daily WHERE ts = (SELECT max(ts) FROM daily_bars)
