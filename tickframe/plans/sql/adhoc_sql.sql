SELECT 'bars' AS feed, coalesce(asset_class, 'unlisted') AS segment, count(*) AS symbols,
       CAST(sum(records) AS BIGINT) AS records, max(last_ts) AS last_ts,
       count(*) FILTER (symbol IN (SELECT symbol FROM index_constituents WHERE date_removed IS NULL)) AS index_members,
       avg(beta) AS avg_beta, avg(annual_volatility_pct) AS avg_volatility_pct, avg(expense_ratio) AS avg_fee,
       CAST(NULL AS DOUBLE) AS avg_spread_bps
FROM (SELECT symbol, count(*) AS records, max(ts) AS last_ts FROM $bars GROUP BY symbol)
LEFT JOIN $listed USING (symbol)
LEFT JOIN $risk USING (symbol)
LEFT JOIN funds USING (symbol)
GROUP BY segment
UNION ALL
SELECT 'quotes', region, count(DISTINCT symbol), count(*), max(ts), NULL, NULL, NULL, NULL, avg(spread_bps)
FROM $quote_rows
GROUP BY region
