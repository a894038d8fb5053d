WITH trackers AS (SELECT symbol, index_tracked, ts, r FROM $returns JOIN funds USING (symbol) WHERE r IS NOT NULL),
frames AS (
    SELECT a.symbol AS symbol1, b.symbol AS symbol2, ts, days, covar_samp(a.r, b.r) OVER frame AS covariance,
           CASE WHEN min(a.r) OVER frame < max(a.r) OVER frame AND min(b.r) OVER frame < max(b.r) OVER frame
                THEN corr(a.r, b.r) OVER frame END AS correlation
    FROM (SELECT *, unnest([30, 90, 252]) AS days FROM trackers) a
    JOIN trackers b USING (index_tracked, ts)
    WHERE a.symbol < b.symbol
    WINDOW frame AS (PARTITION BY a.symbol, b.symbol, days ORDER BY ts ROWS days - 1 PRECEDING)
    QUALIFY count(*) OVER frame = days
)
SELECT symbol1, symbol2, ts, max(correlation) FILTER (days = 30) AS correlation_30d,
       max(correlation) FILTER (days = 90) AS correlation_90d, max(correlation) FILTER (days = 252) AS correlation_252d,
       max(covariance) FILTER (days = 30) AS covariance
FROM frames
GROUP BY symbol1, symbol2, ts
