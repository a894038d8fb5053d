SELECT *, row_number() OVER (PARTITION BY screen ORDER BY abs(correlation) DESC NULLS LAST, symbol1, symbol2) AS rank
FROM (VALUES ('high_positive'), ('holds_symbol')) screens (screen),
     (SELECT * REPLACE (round(correlation, 3) AS correlation) FROM $pair_correlations)
WHERE CASE screen WHEN 'high_positive' THEN correlation > 0.8 ELSE 'SPY' IN (symbol1, symbol2) END
