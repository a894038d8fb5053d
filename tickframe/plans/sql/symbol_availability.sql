SELECT symbol, count(response_id) AS attempts, count(*) FILTER (delivered) AS successes,
       count(*) FILTER (delivered) > 0 AS available, count(*) FILTER (status_code = 402) > 0 AS payment_required,
       arg_max_null(status_code, response_id) AS last_status, arg_max(fetched_at, response_id) AS last_fetched_at
FROM (SELECT DISTINCT symbol FROM universe)
LEFT JOIN (
    SELECT *, status_code = 200 AND json_array_length(document) > 0 AS delivered
    FROM $responses
    WHERE endpoint = 'eod_list'
) USING (symbol)
GROUP BY symbol
