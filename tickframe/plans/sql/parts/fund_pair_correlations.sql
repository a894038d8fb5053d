SELECT symbol1, symbol2, $pearson AS correlation, count(*) AS observations
FROM (SELECT symbol AS symbol1, ts, r AS x FROM $fund_returns WHERE r IS NOT NULL)
JOIN (SELECT symbol AS symbol2, ts, r AS y FROM $fund_returns WHERE r IS NOT NULL) USING (ts)
GROUP BY symbol1, symbol2
