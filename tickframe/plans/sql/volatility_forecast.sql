WITH features AS (
    SELECT symbol, ts, stddev_samp(r) OVER last_5 * sqrt(252) AS vol_5,
           stddev_samp(r) OVER last_20 * sqrt(252) AS vol_20, max(ts) OVER next_20 AS known_at,
           CASE WHEN count(r) OVER next_20 = 20 THEN stddev_samp(r) OVER next_20 * sqrt(252) END AS actual
    FROM $returns
    WINDOW last_5 AS (PARTITION BY symbol ORDER BY ts ROWS 4 PRECEDING),
           last_20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING),
           next_20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
    QUALIFY count(r) OVER last_20 = 20
),
moments AS (
    SELECT avg(vol_5) AS m1, avg(vol_20) AS m2, avg(actual) AS my, var_pop(vol_5) AS v1, var_pop(vol_20) AS v2,
           covar_pop(vol_5, vol_20) AS c12, covar_pop(vol_5, actual) AS c1y, covar_pop(vol_20, actual) AS c2y
    FROM features
    WHERE actual IS NOT NULL AND known_at < '2025-04-01'
)
SELECT symbol, ts, vol_5, vol_20,
       CASE WHEN v1 * v2 - c12 * c12 > 1e-12 * v1 * v2
            THEN my + ((c1y * v2 - c2y * c12) * (vol_5 - m1) + (c2y * v1 - c1y * c12) * (vol_20 - m2))
                      / (v1 * v2 - c12 * c12) END AS predicted,
       actual
FROM features, moments
WHERE ts >= '2025-04-01'
