WITH inserted AS (
    SELECT symbol, timeframe, ts, response_id, open, high, low, close,
           CAST(coalesce(trunc(volume), 0) AS BIGINT) AS volume
    FROM $fetched
    ANTI JOIN $stored USING (symbol, timeframe, ts)
    WHERE ts IS NOT NULL AND timeframe IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY response_id, "position") = 1
)
SELECT *, $series_growth - 1 AS returns
FROM (SELECT * FROM inserted UNION ALL BY NAME SELECT symbol, timeframe, ts, close FROM $bars)
QUALIFY response_id IS NOT NULL
