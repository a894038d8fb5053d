SELECT *
FROM (SELECT symbol AS symbol1, ts, close AS x FROM $fund_daily WHERE close > 0)
JOIN (SELECT symbol AS symbol2, ts, close AS y FROM $fund_daily WHERE close > 0) USING (ts)
