SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY index_name ORDER BY ts) AS index_level
FROM (
    SELECT index_name, ts, count(*) AS members, sum(weight_percent) AS total_weight,
           sum(weight_percent * r) / total_weight AS index_return
    FROM $memberships
    WHERE weight_percent > 0 AND r IS NOT NULL
    GROUP BY index_name, ts
)
