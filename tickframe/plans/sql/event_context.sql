SELECT symbol, move.ts AS event_date, bar.ts, floor(move.r * 10000 + 0.5) / 100 AS return_pct,
       CAST(CAST(bar.ts AS DATE) - CAST(move.ts AS DATE) AS INTEGER) AS day_offset, bar.close, bar.r AS returns
FROM $returns move
JOIN $returns bar USING (symbol)
WHERE abs(move.r) > 0.03 AND abs(epoch(bar.ts) - epoch(move.ts)) <= 5 * 86400
