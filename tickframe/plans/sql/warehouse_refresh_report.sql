WITH incoming AS (
    SELECT symbol, ts, close, CAST(trunc(volume) AS BIGINT) AS volume, true AS is_new
    FROM $fetched
    ANTI JOIN daily_bars USING (symbol, ts)
    WHERE endpoint = 'eod_list' AND ts >= '2025-06-27' AND open + high + low + close + volume IS NOT NULL
    QUALIFY $is_first_fetch
),
runs AS (
    SELECT *, CASE WHEN close > 0 AND lag(close) OVER days > 0 THEN close / lag(close) OVER days - 1 END AS r
    FROM (SELECT symbol, ts, close, volume, false AS is_new FROM $daily UNION ALL SELECT * FROM incoming),
         (VALUES (1), (2)) numbers (run)
    WHERE run = 2 OR NOT is_new
    WINDOW days AS (PARTITION BY run, symbol ORDER BY ts)
),
figures AS (
    SELECT run, symbol, count(*) AS records, max(ts) AS last_ts, arg_max_null(close, ts) AS last_close,
           CASE WHEN symbol <> 'SPY' AND min(m + 0 * r) < max(m + 0 * r) THEN round(regr_slope(r, m), 3) END AS beta,
           round($deviation(r) * sqrt(252) * 100, 2) AS volatility_pct, count(*) FILTER (abs(r) > 0.03) AS events
    FROM runs
    LEFT JOIN (SELECT run, ts, r AS m FROM runs WHERE symbol = 'SPY') USING (run, ts)
    GROUP BY run, symbol
)
SELECT later.* EXCLUDE (run), earlier.beta AS previous_beta, earlier.volatility_pct AS previous_volatility_pct
FROM figures later
LEFT JOIN figures earlier ON earlier.symbol = later.symbol AND earlier.run = 1
WHERE later.run = 2
