WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol1, symbol2]) AS origin, unnest([symbol2, symbol1]) AS target
    FROM $pair_correlations
    WHERE observations >= 30 AND abs(correlation) > 0.8
),
reach (symbol, reached) AS (
    SELECT symbol, symbol FROM daily_bars
    UNION
    SELECT symbol, target FROM reach JOIN links ON origin = reached
)
SELECT symbol, min(reached) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE origin = symbol) AS links
FROM reach
GROUP BY symbol
