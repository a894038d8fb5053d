WITH closes AS (SELECT *, x / y AS ratio FROM $fund_pair_closes WHERE symbol1 < symbol2),
placed AS (
    SELECT *, CASE WHEN row_number() OVER pair >= 3 THEN lag(ratio) OVER pair END AS previous,
           count(*) FILTER (ts >= cutoff) OVER pair - 1 AS held
    FROM closes
    JOIN (SELECT DISTINCT symbol1, symbol2, date_trunc('month', ts) AS cutoff FROM closes) USING (symbol1, symbol2)
    WINDOW pair AS (PARTITION BY cutoff, symbol1, symbol2 ORDER BY ts)
),
signals AS (
    SELECT cutoff, symbol1, symbol2, avg(ratio) AS target,
           (arg_max(ratio, ts) - avg(ratio)) / nullif($deviation(ratio), 0) AS z_score
    FROM placed
    WHERE held < 0
    GROUP BY cutoff, symbol1, symbol2
    HAVING count(*) >= 30 AND $pearson > 0.7 AND abs(z_score) > 1.5 AND min(previous) < max(previous)
       AND regr_slope(ratio - previous, previous) < -ln(2) / 30
),
followed AS (
    SELECT *, min(held) FILTER (held > 0 AND IF(z_score < 0, ratio >= target, ratio <= target))
                  OVER (PARTITION BY cutoff, symbol1, symbol2) AS reverts
    FROM signals JOIN placed USING (cutoff, symbol1, symbol2)
    WHERE held BETWEEN 0 AND 30
)
SELECT CAST(cutoff AS DATE) AS cutoff, symbol1, symbol2, IF(z_score < 0, 'Long', 'Short') AS signal, z_score, target,
       min(ts) AS entry_ts, max(ts) AS exit_ts,
       CASE WHEN reverts IS NOT NULL THEN 'reverted' WHEN max(held) = 30 THEN 'timeout' ELSE 'open' END AS outcome,
       -sign(z_score) * (arg_max(x, ts) / arg_min(x, ts) - arg_max(y, ts) / arg_min(y, ts)) AS trade_return
FROM followed
WHERE held <= coalesce(reverts, 30)
GROUP BY cutoff, symbol1, symbol2, z_score, target, reverts
