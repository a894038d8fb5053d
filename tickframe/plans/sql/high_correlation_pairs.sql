SELECT * FROM $fund_pair_correlations WHERE symbol1 < symbol2 AND abs(correlation) > 0.8
