SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, symbol, ts) AS INTEGER) AS rank, symbol, ts AS event_date,
       floor(r * 10000 + 0.5) / 100 AS return_pct, close
FROM $returns
WHERE abs(r) > 0.03
QUALIFY rank <= 10
