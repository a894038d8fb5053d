SELECT symbol, timeframe, ts, close, $series_growth - 1 AS returns, ln($series_growth) AS log_returns,
       (high + low + close) / 3 AS vwap
FROM $bars
