WITH positions AS (
    SELECT symbol, ts, close, avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 49 PRECEDING) AS slow,
           avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING) - slow > 1e-9 * slow AS is_long
    FROM $daily
    WHERE close > 0
),
steps AS (
    SELECT *, coalesce(lag(is_long) OVER days, false) AS was_long, close / lag(close) OVER days AS growth
    FROM positions
    WINDOW days AS (PARTITION BY symbol ORDER BY ts)
),
equities AS (SELECT *, product(if(was_long, growth, 1)) OVER (PARTITION BY symbol ORDER BY ts) AS equity FROM steps)
SELECT symbol, count(*) AS bars, count(*) FILTER (is_long) AS long_bars,
       count(*) FILTER (is_long AND NOT was_long) AS trades, arg_max(equity, ts) AS strategy_growth,
       arg_max(close, ts) / arg_min(close, ts) AS hold_growth, max(1 - equity / peak) AS max_drawdown
FROM (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY ts) AS peak FROM equities)
GROUP BY symbol
