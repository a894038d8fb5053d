SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document FROM payloads
