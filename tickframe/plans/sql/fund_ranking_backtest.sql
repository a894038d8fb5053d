WITH priced AS (
    SELECT symbol, expense_ratio, ts, close, CAST(date_trunc('month', ts) AS DATE) AS bar_month,
           close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS r
    FROM $daily JOIN funds USING (symbol)
    WHERE close > 0
),
known AS (
    SELECT month, symbol, expense_ratio, (list(r ORDER BY ts DESC) FILTER (bar_month < month))[:21] AS recent,
           last(close ORDER BY ts) FILTER (bar_month = month - INTERVAL 1 MONTH) AS opening,
           last(close ORDER BY ts) FILTER (bar_month = month) AS closing
    FROM (SELECT DISTINCT bar_month AS month FROM priced) JOIN priced ON bar_month <= month
    GROUP BY month, symbol, expense_ratio
),
held AS (
    SELECT month, symbol, expense_ratio, coalesce(closing / opening, 1) AS growth,
           CAST(1 + 5 * (row_number() OVER (
               PARTITION BY month
               ORDER BY round(list_stddev_samp(recent) * sqrt(252) * 100, 2) DESC, expense_ratio NULLS LAST, symbol
           ) - 1) // count(*) OVER (PARTITION BY month) AS INT) AS quintile
    FROM known
    WHERE opening IS NOT NULL AND list_count(recent) = 21
)
SELECT now.month, now.quintile, count(*) AS holdings, count(*) - count(earlier.symbol) AS entered,
       avg(now.expense_ratio) AS avg_fee, avg(now.growth) AS month_growth,
       product(avg(now.growth)) OVER (PARTITION BY now.quintile ORDER BY now.month) AS equity
FROM held now
LEFT JOIN held earlier
    ON earlier.symbol = now.symbol AND earlier.quintile = now.quintile AND earlier.month = now.month - INTERVAL 1 MONTH
GROUP BY now.month, now.quintile
