SELECT *, coalesce(status_code = 200, false) AND required_fields AND data_count > 0 AS is_valid
FROM (
    SELECT response_id, symbol, status_code, coalesce(strlen(body), 0) AS response_size,
           coalesce(json_type(document) = 'OBJECT', false) AS json_valid,
           coalesce(list_has_all(json_keys(document), ['symbol', 'historical']), false) AS required_fields,
           CAST(coalesce(json_array_length(document, '/historical'), 0) AS INTEGER) AS data_count
    FROM $responses
    WHERE endpoint = 'daily_envelope'
)
