WITH bars AS (SELECT *, $daily_return AS r FROM $fetched_funds),
metrics AS (
    SELECT symbol, $deviation(r) * sqrt(252) AS volatility,
           if($deviation(r) = 0, 0, avg(r) * 252 / (stddev_samp(r) * sqrt(252))) AS sharpe_ratio,
           avg(volume) AS avg_volume, max(high) - min(low) AS price_range,
           arg_max(close, ts) FILTER (close > 0) / arg_min(close, ts) FILTER (close > 0) - 1 AS total_return
    FROM bars GROUP BY symbol HAVING count(*) >= 30
)
SELECT symbol, name, if(records IS NULL, 'FAILED', 'SUCCESS') AS status, coalesce(records, 0) AS records,
       metrics.* EXCLUDE (symbol)
FROM funds
LEFT JOIN (SELECT symbol, count(*) AS records FROM bars GROUP BY symbol) USING (symbol)
LEFT JOIN metrics USING (symbol)
