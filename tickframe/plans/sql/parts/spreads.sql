WITH ratios AS (
    SELECT *, x / y AS ratio, CASE WHEN row_number() OVER pair >= 3 THEN lag(x / y) OVER pair END AS previous
    FROM $fund_pair_closes
    WHERE symbol1 < symbol2
    WINDOW pair AS (PARTITION BY symbol1, symbol2 ORDER BY ts)
),
described AS (
    SELECT symbol1, symbol2, count(*) AS observations, $pearson AS correlation, avg(ratio) AS ratio_mean,
           $deviation(ratio) AS ratio_std, arg_max(ratio, ts) AS ratio_last,
           CASE WHEN min(previous) < max(previous) THEN regr_slope(ratio - previous, previous) ELSE 0 END AS slope
    FROM ratios
    GROUP BY symbol1, symbol2
    HAVING count(*) >= 30
)
SELECT * EXCLUDE (slope), coalesce((ratio_last - ratio_mean) / nullif(ratio_std, 0), 0) AS z_score,
       slope AS reversion_slope, CASE WHEN slope < 0 THEN -ln(2) / slope ELSE 'infinity'::DOUBLE END AS half_life
FROM described
