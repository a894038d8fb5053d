SELECT index_tracked, count(*) AS fund_count, avg(total_return) AS avg_total_return, min(volatility) AS vol_min,
       quantile_cont(volatility, 0.25) AS vol_q1, median(volatility) AS vol_median,
       quantile_cont(volatility, 0.75) AS vol_q3, max(volatility) AS vol_max,
       row_number() OVER (ORDER BY avg(total_return) DESC, index_tracked) AS rank
FROM (
    SELECT symbol, round(stddev_samp(r), 4) * sqrt(252) * 100 AS volatility,
           (arg_max(close, ts) FILTER (close > 0) / arg_min(close, ts) FILTER (close > 0) - 1) * 100 AS total_return
    FROM $returns GROUP BY symbol HAVING count(r) >= 2
)
JOIN funds USING (symbol)
WHERE index_tracked IS NOT NULL AND expense_ratio IS NOT NULL
GROUP BY index_tracked
