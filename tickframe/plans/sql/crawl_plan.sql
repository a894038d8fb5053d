SELECT DISTINCT symbol, timeframe, asset_class,
       CASE WHEN asset_class = 'crypto' THEN 'Binance' ELSE 'FMP' END AS data_source,
       CASE WHEN asset_class = 'crypto' THEN 'klines' WHEN timeframe = '1day' THEN 'daily_envelope'
            ELSE 'intraday_list' END AS endpoint,
       CASE WHEN asset_class = 'crypto' THEN timeframe[:2] ELSE timeframe END AS vendor_interval,
       DATE '2025-07-02' - CASE WHEN asset_class <> 'crypto' AND timeframe = '1min' THEN 365 ELSE years * 365 END
           AS start_date,
       DATE '2025-07-02' AS end_date
FROM (SELECT *, trim(unnest(string_split(timeframes, ',')), ' ') AS timeframe FROM $listed)
WHERE priority <= 1 AND years > 0 AND asset_class IN ('stock', 'etf', 'commodity', 'crypto')
  AND timeframe IN ('1min', '1hour', '1day')
