WITH series AS (
    SELECT symbol, timeframe, count(*) AS total_records, count(*) FILTER (asset_class = 'crypto') > 0 AS crypto,
           count(*) FILTER (open + high + low + close IS NULL OR open <= 0 OR volume < 0
                            OR high < open OR high < close OR low > open OR low > close) AS anomalies,
           list(DISTINCT CAST(ts AS DATE)) AS days
    FROM $bars
    GROUP BY symbol, timeframe
),
missing AS (
    SELECT symbol, timeframe, count(*) AS missing_days,
           count(DISTINCT len(list_filter(days, lambda held: held < day))) AS data_gaps
    FROM (SELECT *, CAST(unnest(range(list_min(days), list_max(days), INTERVAL 1 DAY)) AS DATE) AS day FROM series)
    WHERE (crypto OR isodow(day) <= 5) AND NOT list_contains(days, day)
    GROUP BY symbol, timeframe
)
SELECT symbol, timeframe, DATE '2025-07-02' AS check_date, total_records, coalesce(missing_days, 0) AS missing_days,
       coalesce(data_gaps, 0) AS data_gaps, anomalies,
       100 * (total_records - anomalies) / (total_records + coalesce(missing_days, 0)) AS quality_score
FROM series
LEFT JOIN missing USING (symbol, timeframe)
