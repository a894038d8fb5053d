SELECT 'beta_results' AS result_table, symbol, '' AS detail, beta AS value, observations
FROM $risk WHERE observations > 0
UNION ALL
SELECT 'correlation_matrix', symbol1, symbol2, round(correlation, 3), observations FROM $pair_correlations
UNION ALL
SELECT 'volatility_metrics', symbol, '', annual_volatility_pct, days FROM $risk WHERE days > 0
UNION ALL
SELECT 'significant_events', symbol, strftime(ts, '%Y-%m-%d'), floor(r * 10000 + 0.5) / 100, 1
FROM $returns WHERE abs(r) > 0.03
