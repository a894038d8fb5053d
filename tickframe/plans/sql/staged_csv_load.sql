WITH fates AS (
    SELECT path, volume, ts IS NOT NULL AND numbers_sound AS readable,
           row_number() OVER (
               PARTITION BY numbers_sound, ts, coalesce(nullif(cell['symbol'], ''), tokens[1]),
                            coalesce(nullif(cell['timeframe'], ''), tokens[2])
               ORDER BY path, line
           ) = 1 AS is_first
    FROM $lines
    WHERE path LIKE 'staged/%'
)
SELECT path, count(readable) > 0 AS loaded, count(*) FILTER (readable AND is_first) AS inserted,
       count(*) FILTER (readable AND NOT is_first) AS skipped, count(*) FILTER (NOT readable) AS errors,
       CAST(coalesce(sum(CAST(trunc(volume) AS BIGINT)) FILTER (readable AND is_first), 0) AS BIGINT)
           AS volume_inserted
FROM bar_files
LEFT JOIN fates USING (path)
WHERE path LIKE 'staged/%'
GROUP BY path
