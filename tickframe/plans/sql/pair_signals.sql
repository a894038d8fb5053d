SELECT symbol1, symbol2, symbol1 || '-' || symbol2 AS pair, correlation, z_score, half_life,
       if(z_score < 0, 'Long', 'Short') AS signal,
       row_number() OVER (ORDER BY abs(z_score) DESC, symbol1, symbol2) AS rank
FROM $signals
