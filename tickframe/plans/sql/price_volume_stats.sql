SELECT symbol, count(*) AS bars, avg(close) AS avg_close, max(close) - min(close) AS price_range,
       $deviation(close) AS price_std, price_std * sqrt(252) * 100 AS scaled_price_std, avg(volume) AS avg_volume,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM $daily
WHERE ts >= '2025-06-02'
GROUP BY symbol
