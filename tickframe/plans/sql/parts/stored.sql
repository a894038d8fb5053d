SELECT *, '1day' AS timeframe FROM daily_bars
UNION ALL BY NAME
SELECT * FROM intraday_bars
