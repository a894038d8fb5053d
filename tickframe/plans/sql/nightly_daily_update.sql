WITH incoming AS (
    SELECT symbol, ts, close, CAST(trunc(volume) AS BIGINT) AS volume, true AS is_new
    FROM $fetched
    ANTI JOIN daily_bars USING (symbol, ts)
    WHERE endpoint = 'eod_list' AND ts >= '2025-06-27' AND open + high + low + close + volume IS NOT NULL
    QUALIFY $is_first_fetch
),
updated AS (
    SELECT *, $daily_return AS r, $recency AS recency
    FROM (SELECT symbol, ts, close, volume, false AS is_new FROM $daily UNION ALL SELECT * FROM incoming)
)
SELECT symbol, count(*) FILTER (is_new) AS inserted, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max_null(close, ts) AS latest_price,
       CAST(trunc(avg(volume) FILTER (recency <= 30)) AS BIGINT) AS avg_volume_30d,
       round(stddev_samp(r) FILTER (recency <= 29) * sqrt(252) * 100, 2) AS volatility_30d
FROM updated
GROUP BY symbol
