WITH marked AS (SELECT *, ts = max(ts) OVER (PARTITION BY symbol) AS is_own_last FROM $daily)
SELECT symbol, ts, close, volume, count(*) FILTER (is_own_last) OVER (PARTITION BY ts) AS symbols_ending, is_own_last
FROM marked
QUALIFY symbols_ending > 0
