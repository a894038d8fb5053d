SELECT CAST(row_number() OVER (ORDER BY volume DESC, symbol, ts) AS INTEGER) AS rank, *
FROM (SELECT symbol, ts, volume, close, avg(volume) OVER (PARTITION BY symbol) AS avg_volume FROM $daily)
WHERE volume > 2 * avg_volume
QUALIFY rank <= 20
