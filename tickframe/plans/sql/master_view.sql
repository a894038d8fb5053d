SELECT CAST(row_number() OVER (ORDER BY ts DESC, symbol) AS INTEGER) AS rank, symbol, ts, close, r AS returns, beta,
       r_squared, annual_volatility_pct, sharpe_ratio, correlation AS corr_with_spy
FROM $returns
LEFT JOIN $risk USING (symbol)
WHERE ts > '2025-01-01'
QUALIFY rank <= 100
