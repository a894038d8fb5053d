SELECT symbol, timeframe, count(*) AS total_records,
       count(*) FILTER (open > 0 AND high > 0 AND low > 0 AND close > 0) AS valid_prices,
       count(*) FILTER (volume >= 0) AS valid_volumes,
       count(*) FILTER (high >= open AND high >= close AND low <= open AND low <= close) AS valid_ohlc,
       100 * valid_prices / total_records AS price_rate, 100 * valid_volumes / total_records AS volume_rate,
       100 * valid_ohlc / total_records AS ohlc_rate, avg(close) AS avg_close, min(volume) AS min_volume,
       max(volume) AS max_volume
FROM $stored
GROUP BY symbol, timeframe
