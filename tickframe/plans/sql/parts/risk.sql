SELECT symbol, observations, round(beta, 3) AS beta, round(correlation * correlation, 3) AS r_squared,
       round(correlation, 3) AS correlation, round(sd * sqrt(252) * 100, 2) AS annual_volatility_pct,
       round(mean / nullif(sd, 0) * sqrt(252), 2) AS sharpe_ratio, days
FROM (SELECT symbol, avg(r) AS mean, $deviation(r) AS sd, count(r) AS days FROM $returns GROUP BY symbol)
LEFT JOIN $fits USING (symbol)
