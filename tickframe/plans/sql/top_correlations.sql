SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, symbol1, symbol2) AS INTEGER) AS rank, *
FROM (SELECT * REPLACE (round(correlation, 3) AS correlation) FROM $pair_correlations WHERE observations >= 10)
WHERE correlation IS NOT NULL
QUALIFY rank <= 5
