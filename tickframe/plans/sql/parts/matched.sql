SELECT own.symbol, own.r AS y, market.r AS x
FROM $returns own
JOIN $returns market USING (ts)
WHERE market.symbol = 'SPY' AND own.symbol <> 'SPY' AND own.r IS NOT NULL AND market.r IS NOT NULL
