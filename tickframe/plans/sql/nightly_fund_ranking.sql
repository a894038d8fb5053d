WITH bars AS (SELECT *, $daily_return AS r, $recency AS recency FROM $fetched_funds WHERE ts >= '2025-06-02'),
metrics AS (
    SELECT symbol, round(stddev_samp(r) FILTER (recency <= 21) * sqrt(252) * 100, 2) AS volatility_monthly,
           round(stddev_samp(r) * sqrt(252) * 100, 2) AS volatility_annual,
           if(count(*) <= 21, 0, round(100 * (max(close) FILTER (recency = 1 AND close > 0)
                                              / max(close) FILTER (recency = 21 AND close > 0) - 1), 2))
               AS price_change_1m,
           CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume, arg_max_null(close, ts) AS latest_price
    FROM bars GROUP BY symbol HAVING count(*) >= 20
)
SELECT * EXCLUDE (index_tracked),
       row_number() OVER (ORDER BY volatility_monthly DESC NULLS LAST, expense_ratio NULLS LAST, symbol) AS rank
FROM funds
JOIN (SELECT symbol, count(*) AS bars FROM bars GROUP BY symbol) USING (symbol)
LEFT JOIN metrics USING (symbol)
