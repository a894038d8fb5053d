WITH priced AS (
    SELECT *, CAST(ts AS DATE) AS day, if(high > 0 AND low > 0 AND volume > 0, volume, NULL) AS weight
    FROM $bars
    WHERE timeframe = '1min' AND ts = date_trunc('minute', ts) AND close > 0
),
minutes AS (
    SELECT symbol, day, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts FROM priced GROUP BY symbol, day
),
carried AS (
    SELECT symbol, ts, close IS NULL AS filled, open, high, low, coalesce(volume, 0) AS volume,
           last(close IGNORE NULLS) OVER so_far AS latest, max(priced.ts) OVER so_far AS latest_ts,
           sum(weight * ((high + low + close) / 3)) OVER so_far / sum(weight) OVER so_far AS session_vwap
    FROM minutes
    LEFT JOIN priced USING (symbol, day, ts)
    WINDOW so_far AS (PARTITION BY symbol, day ORDER BY ts)
)
SELECT symbol, ts, filled, if(filled, latest, open) AS open, if(filled, latest, high) AS high,
       if(filled, latest, low) AS low, latest AS close, volume,
       CAST(date_diff('minute', latest_ts, ts) AS INT) AS stale_minutes, session_vwap
FROM carried
