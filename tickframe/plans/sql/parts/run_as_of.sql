WITH daily_bars AS (SELECT * FROM main.daily_bars WHERE inserted_at <= @)
SELECT *, @ AS calculated_at FROM $headlines
