SELECT symbol, check_date, max(CAST(ts AS DATE)) AS latest_date,
       CAST(check_date - latest_date AS INTEGER) AS days_old,
       CASE dayname(check_date) WHEN 'Saturday' THEN 1 WHEN 'Sunday' THEN 2 ELSE 0 END AS allowed_age,
       days_old <= allowed_age + 1 AS is_fresh, days_old > allowed_age AS warning
FROM daily_bars
JOIN (SELECT DATE '2025-07-02' - CAST(range AS INTEGER) AS check_date FROM range(7)) ON CAST(ts AS DATE) <= check_date
GROUP BY symbol, check_date
