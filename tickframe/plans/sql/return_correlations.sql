SELECT *, CASE WHEN correlation IS NOT NULL AND row_number() OVER strength <= 5
               THEN CAST(row_number() OVER strength AS INTEGER) END AS top_rank
FROM (SELECT * REPLACE (round(correlation, 3) AS correlation) FROM $pair_correlations WHERE observations >= 10)
WINDOW strength AS (ORDER BY abs(correlation) DESC NULLS LAST, symbol1, symbol2)
