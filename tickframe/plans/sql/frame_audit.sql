SELECT exchange,
       CASE WHEN NOT is_object THEN 'not_json' WHEN kind IS NULL THEN 'control' WHEN NOT well_formed THEN 'malformed'
            WHEN symbol IS NULL THEN 'unsubscribed' ELSE 'accepted' END AS outcome,
       count(*) AS frames, CAST(sum(strlen(payload)) AS BIGINT) AS payload_bytes,
       count(*) - count(DISTINCT payload) AS repeats, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM $messages
GROUP BY ALL
