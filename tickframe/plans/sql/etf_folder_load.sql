SELECT tokens[1] AS symbol, nullif(coalesce(cell['asset_class'], 'etf'), '') AS asset_class,
       nullif(coalesce(cell['index_membership'], if(tokens[1] IN ('SPY', 'QQQ'), 'SP500', 'N/A')), '')
           AS index_membership,
       ts, nullif(coalesce(cell['timeframe'], tokens[2]), '') AS timeframe, open, high, low, close,
       CAST(trunc(volume) AS BIGINT) AS volume,
       if(cell['adjClose'] IS NULL, close, $number(cell['adjClose'])) AS adj_close,
       if(cell['vwap'] IS NULL, (high + low + close) / 3, $number(cell['vwap'])) AS vwap,
       if(cell['returns'] IS NULL, 0, $number(cell['returns'])) AS returns,
       if(cell['log_returns'] IS NULL, 0, $number(cell['log_returns'])) AS log_returns,
       nullif(coalesce(cell['data_source'], 'FMP'), '') AS data_source
FROM $lines
WHERE path LIKE 'staged/etf/%' AND ts IS NOT NULL AND volume IS NOT NULL AND numbers_sound
