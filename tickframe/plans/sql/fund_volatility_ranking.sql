WITH bars AS (
    SELECT *, CASE WHEN count(r) OVER one_year = 252 THEN stddev_samp(r) OVER one_year * sqrt(252) END AS rolling
    FROM (SELECT *, $daily_return AS r FROM $fetched_funds)
    WINDOW one_year AS (PARTITION BY symbol ORDER BY ts ROWS 251 PRECEDING)
)
SELECT symbol, name, data_points, avg_volume, latest_price, volatility, fee AS expense_ratio,
       row_number() OVER (ORDER BY volatility DESC NULLS LAST, fee NULLS LAST, symbol) AS rank
FROM (
    SELECT symbol, count(*) AS data_points, CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume,
           arg_max_null(close, ts) AS latest_price, round(arg_max(rolling, ts), 4) AS volatility
    FROM bars GROUP BY symbol
)
JOIN funds USING (symbol)
LEFT JOIN $offers USING (symbol)
