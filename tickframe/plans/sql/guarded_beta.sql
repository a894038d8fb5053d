SELECT symbol, coalesce(beta, 0) AS beta, correlation * correlation AS r_squared, correlation, observations
FROM $fits
WHERE observations >= 20
UNION ALL
SELECT DISTINCT symbol, 1, NULL, NULL, NULL FROM daily_bars WHERE symbol = 'SPY'
