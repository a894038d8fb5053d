SELECT count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT symbol) AS symbols FROM $stored
