WITH lines AS (SELECT symbol, coalesce(beta, 0) AS slope, mean_y - slope * mean_x AS alpha FROM $fits)
SELECT symbol, alpha, slope AS beta,
       if(min(y) < max(y), 1 - avg((y - alpha - slope * x) ^ 2) / var_pop(y), 0) AS r_squared,
       sqrt(avg((y - alpha - slope * x) ^ 2)) AS rmse, alpha * 252 * 100 AS annual_alpha_pct, count(*) AS observations
FROM $matched
JOIN lines USING (symbol)
GROUP BY symbol, alpha, slope
HAVING count(*) >= 30
