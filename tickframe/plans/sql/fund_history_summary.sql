WITH bars AS (SELECT *, $daily_return AS r, $recency AS recency FROM $fetched_funds),
statistics AS (
    SELECT symbol, round(stddev_samp(r) * sqrt(252), 4) AS volatility_annual,
           round(stddev_samp(r) FILTER (recency <= 30) * sqrt(252), 4) AS volatility_30d,
           CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume, max(close) - min(close) AS price_range,
           arg_max_null(close, ts) AS latest_price
    FROM bars GROUP BY symbol HAVING count(*) >= 20
)
SELECT symbol, coalesce(name, '') AS name, fee AS expense_ratio, total_records, statistics.* EXCLUDE (symbol),
       row_number() OVER (ORDER BY volatility_annual DESC NULLS LAST, fee NULLS LAST, symbol) AS rank
FROM (SELECT symbol, count(*) AS total_records FROM bars GROUP BY symbol)
LEFT JOIN statistics USING (symbol)
LEFT JOIN (
    SELECT * FROM $profiles WHERE endpoint = 'profile' QUALIFY response_id = max(response_id) OVER (PARTITION BY symbol)
) USING (symbol)
