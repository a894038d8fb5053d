SELECT symbol, '1' || unit AS timeframe, start AS ts, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS minutes
FROM (SELECT *, date_trunc(unit, ts) AS start FROM $bars, (VALUES ('hour'), ('day')) units (unit))
WHERE timeframe = '1min'
GROUP BY symbol, unit, start
