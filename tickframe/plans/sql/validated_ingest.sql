WITH latest AS (SELECT * FROM $checked_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY symbol)),
counts AS (
    SELECT symbol, is_valid AS fetched, coalesce(bars, 0) AS total_rows,
           coalesce(bars, 0) - coalesce(faulty, 0) AS valid_rows, coalesce(types, 0) AS type_errors,
           coalesce(constraints, 0) AS constraint_violations, coalesce(rules, 0) AS rule_violations, last_ts
    FROM latest
    LEFT JOIN (SELECT response_id AS id, count(*) AS bars, max(ts) AS last_ts FROM $fetched GROUP BY id) b
      ON is_valid AND b.id = response_id
    LEFT JOIN (
        SELECT response_id AS id, count(DISTINCT "position") AS faulty, count(*) FILTER (category = 'type') AS types,
               count(*) FILTER (category = 'constraint') AS constraints,
               count(*) FILTER (category = 'business') AS rules
        FROM $faults GROUP BY id
    ) f ON is_valid AND f.id = response_id
)
SELECT * EXCLUDE (last_ts), coalesce(100 * valid_rows / nullif(total_rows, 0), 0) AS validation_rate,
       if(valid_rows = total_rows, total_rows, 0) AS inserted,
       CAST(DATE '2025-07-02' - CAST(last_ts AS DATE) AS INTEGER) AS days_old,
       5 * count(*) FILTER (fetched) OVER () >= 4 * count(*) OVER ()
           AND bool_or(valid_rows = total_rows AND total_rows > 0) OVER () AS run_passed
FROM counts
