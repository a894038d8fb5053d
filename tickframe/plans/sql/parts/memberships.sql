SELECT index_name, symbol, ts, weight_percent, close, r
FROM $returns
JOIN index_constituents USING (symbol)
WHERE index_name IS NOT NULL AND date_added <= ts AND (date_removed IS NULL OR ts < date_removed)
QUALIFY row_number() OVER (
    PARTITION BY index_name, symbol, ts ORDER BY recorded_at DESC, weight_percent DESC NULLS LAST
) = 1
