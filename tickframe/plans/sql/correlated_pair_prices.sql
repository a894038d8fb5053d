SELECT symbol1, symbol2, a.ts, a.close AS close1, b.close AS close2, round(correlation, 3) AS correlation
FROM $pair_correlations
JOIN $daily a ON a.symbol = symbol1
JOIN $daily b ON b.symbol = symbol2 AND b.ts = a.ts
WHERE round(correlation, 3) > 0.9
