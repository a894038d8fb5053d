SELECT symbol, CAST(date_trunc('month', ts) AS DATE) AS month, max(high) AS monthly_high, min(low) AS monthly_low,
       count(*) AS bars
FROM $daily
GROUP BY ALL
