WITH judged AS (
    SELECT *, if(endpoint = 'daily_envelope', document -> 'historical', document) AS elements,
           coalesce(status_code = 200 AND json_type(elements) = 'ARRAY' AND json_array_length(elements) > 0, false) AS good
    FROM $responses
),
numbered AS (
    SELECT *, sum(CAST(good AS INT)) OVER (PARTITION BY symbol, endpoint, timeframe ORDER BY response_id)
              - CAST(good AS INT) AS goods_before,
           CASE WHEN status_code IS NULL THEN 'timeout' WHEN status_code = 402 THEN 'payment_required'
                WHEN status_code = 429 THEN 'rate_limited' WHEN status_code = 200 THEN 'no_data'
                ELSE 'http_error' END AS fault
    FROM judged
)
SELECT min(response_id) AS first_response_id, symbol, endpoint, timeframe,
       first(fetched_at ORDER BY response_id) AS opened_at, count(*) FILTER (NOT good) AS failures,
       last(fault ORDER BY response_id) FILTER (NOT good) AS cause, max(response_id) FILTER (good) AS resolved_by,
       max(fetched_at) FILTER (good) AS resolved_at
FROM numbered
GROUP BY symbol, endpoint, timeframe, goods_before
HAVING failures > 0
