WITH numbered AS (SELECT symbol, ts, close, r, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM $returns),
members AS (
    SELECT bar.symbol, bar.ts, window_days, member.r, member.r - avg(member.r) OVER frame AS gap,
           1 - member.close / max(member.close) OVER (frame ORDER BY member.n) AS drawdown
    FROM (SELECT *, unnest([30, 90, 252]) AS window_days FROM numbered) bar
    JOIN numbered member ON member.symbol = bar.symbol AND member.n BETWEEN bar.n - window_days + 1 AND bar.n
    WHERE bar.n > window_days
    WINDOW frame AS (PARTITION BY bar.symbol, bar.ts, window_days)
)
SELECT symbol, ts, window_days, avg(r) AS mean_return, $deviation(r) AS std_dev,
       mean_return / nullif(std_dev, 0) * sqrt(252) AS sharpe_ratio, max(drawdown) AS max_drawdown,
       quantile_cont(r, 0.05) AS var_95,
       CASE WHEN std_dev > 0 THEN avg(gap ^ 3) / avg(gap ^ 2) ^ 1.5 END AS skewness,
       CASE WHEN std_dev > 0 THEN avg(gap ^ 4) / avg(gap ^ 2) ^ 2 - 3 END AS kurtosis
FROM members
GROUP BY symbol, ts, window_days
HAVING count(r) = window_days
