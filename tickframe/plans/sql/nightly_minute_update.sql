WITH minutes AS (SELECT symbol, ts, volume FROM intraday_bars WHERE timeframe = '1min'),
incoming AS (
    SELECT *, ts IS NOT NULL AND open + high + low + close IS NOT NULL AS readable
    FROM $fetched
    WHERE endpoint = 'intraday_list' AND timeframe = '1min'
),
added AS (
    SELECT symbol, ts, CAST(coalesce(trunc(volume), 0) AS BIGINT) AS volume
    FROM incoming
    ANTI JOIN minutes USING (symbol, ts)
    WHERE readable
    QUALIFY $is_first_fetch
)
SELECT symbol, offered IS NOT NULL AS available, coalesce(inserted, 0) AS inserted,
       coalesce(offered, 0) - coalesce(inserted, 0) AS skipped, coalesce(errors, 0) AS errors,
       coalesce(records, 0) AS records, CAST(coalesce(volume, 0) AS BIGINT) AS total_volume, earliest, latest
FROM (SELECT DISTINCT symbol FROM payloads WHERE endpoint = 'intraday_list' AND timeframe = '1min')
LEFT JOIN (
    SELECT symbol, count(*) FILTER (readable) AS offered, count(*) FILTER (NOT readable) AS errors
    FROM incoming GROUP BY symbol
) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS inserted FROM added GROUP BY symbol) USING (symbol)
LEFT JOIN (
    SELECT symbol, count(*) AS records, sum(volume) AS volume, min(ts) AS earliest, max(ts) AS latest
    FROM (SELECT * FROM minutes UNION ALL SELECT * FROM added) GROUP BY symbol
) USING (symbol)
