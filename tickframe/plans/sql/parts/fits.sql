SELECT symbol, count(*) AS observations, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       $pearson AS correlation, avg(y) AS mean_y, avg(x) AS mean_x
FROM $matched
GROUP BY symbol
