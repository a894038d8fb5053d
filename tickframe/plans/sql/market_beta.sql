SELECT symbol, beta, r_squared, correlation, observations FROM $risk WHERE observations > 0
