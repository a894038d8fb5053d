SELECT screen, symbol, value,
       row_number() OVER (PARTITION BY screen ORDER BY if(screen = 'low_volatility', value, -value), symbol) AS rank
FROM $risk,
LATERAL (VALUES
    ('high_beta', beta, beta > 1.2),
    ('well_explained', r_squared, r_squared > 0.9),
    ('high_sharpe', sharpe_ratio, sharpe_ratio > 1),
    ('low_volatility', annual_volatility_pct, annual_volatility_pct < 20),
    ('high_volatility', annual_volatility_pct, annual_volatility_pct > 25)
) screens (screen, value, passes)
WHERE passes
