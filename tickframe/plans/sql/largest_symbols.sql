SELECT CAST(row_number() OVER (ORDER BY records DESC, symbol, asset_class) AS INTEGER) AS rank, *
FROM (SELECT symbol, coalesce(asset_class, 'N/A') AS asset_class, count(*) AS records FROM $stored GROUP BY ALL)
QUALIFY rank <= 10
