WITH newest AS (
    SELECT * REPLACE (TRY_CAST(trunc(volume) AS BIGINT) AS volume) FROM $fetched
    WHERE endpoint <> 'intraday_list' AND timeframe = '1day' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY response_id DESC, "position") = 1
)
SELECT symbol, ts,
       CASE WHEN s.inserted_at IS NOT NULL THEN 'differs' WHEN first_ts < ts AND ts < last_ts THEN 'hole' ELSE 'outside'
       END AS finding,
       CASE WHEN finding <> 'differs' THEN '' ELSE concat_ws(',',
           CASE WHEN coalesce(abs(f.open - s.open) > 1e-6, f.open IS NOT NULL) THEN 'open' END,
           CASE WHEN coalesce(abs(f.high - s.high) > 1e-6, f.high IS NOT NULL) THEN 'high' END,
           CASE WHEN coalesce(abs(f.low - s.low) > 1e-6, f.low IS NOT NULL) THEN 'low' END,
           CASE WHEN coalesce(abs(f.close - s.close) > 1e-6, f.close IS NOT NULL) THEN 'close' END,
           CASE WHEN coalesce(abs(f.volume - s.volume) > 1e-6, f.volume IS NOT NULL) THEN 'volume' END
       ) END AS fields,
       response_id, s.close AS stored_close, f.close AS fetched_close, s.volume AS stored_volume,
       f.volume AS fetched_volume
FROM newest f
LEFT JOIN $daily s USING (symbol, ts)
LEFT JOIN (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM daily_bars GROUP BY symbol) USING (symbol)
WHERE finding <> 'differs' OR fields <> ''
