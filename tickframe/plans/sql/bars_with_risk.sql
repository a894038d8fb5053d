SELECT symbol, ts, close, beta, r_squared, annual_volatility_pct, sharpe_ratio
FROM $daily
JOIN $risk USING (symbol)
WHERE observations > 0
