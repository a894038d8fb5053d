WITH newest AS (
    SELECT * FROM $fetched
    WHERE endpoint = 'eod_list' AND ts >= '2020-07-03'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY symbol)
),
bars AS (SELECT *, $daily_return AS r, $recency AS recency FROM (SELECT * FROM newest QUALIFY $is_first_fetch)),
statistics AS (
    SELECT symbol, round(stddev_samp(r) * sqrt(252) * 100, 2) AS volatility,
           round(stddev_samp(r) FILTER (recency <= 30) * sqrt(252) * 100, 2) AS volatility_30d,
           CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume, arg_max_null(close, ts) AS latest_price
    FROM bars GROUP BY symbol HAVING count(*) >= 20
)
SELECT symbol, if(expense_ratio IS NULL, 'Stock', 'ETF') AS type, expense_ratio,
       (SELECT count(*) FROM daily_bars old WHERE old.symbol = loaded.symbol) AS removed, total_records, date_range,
       volatility, volatility_30d, avg_volume, latest_price,
       row_number() OVER (
           PARTITION BY expense_ratio IS NULL ORDER BY volatility DESC NULLS LAST, expense_ratio NULLS LAST, symbol
       ) AS rank
FROM (
    SELECT symbol, count(*) AS total_records,
           strftime(min(ts), '%Y-%m-%d') || ' to ' || strftime(max(ts), '%Y-%m-%d') AS date_range
    FROM bars GROUP BY symbol
) loaded
LEFT JOIN statistics USING (symbol)
LEFT JOIN funds USING (symbol)
