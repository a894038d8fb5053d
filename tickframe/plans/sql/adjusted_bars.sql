WITH priced AS (SELECT * FROM $daily WHERE close > 0),
own AS (SELECT symbol, ts, adj_close / close AS factor FROM priced WHERE adj_close > 0),
restated AS (
    SELECT priced.*, coalesce(earlier.factor, later.factor, 1) AS factor
    FROM priced
    ASOF LEFT JOIN own earlier ON earlier.symbol = priced.symbol AND priced.ts >= earlier.ts
    ASOF LEFT JOIN own later ON later.symbol = priced.symbol AND priced.ts <= later.ts
),
stepped AS (SELECT *, factor / lag(factor) OVER (PARTITION BY symbol ORDER BY ts) AS step FROM restated)
SELECT symbol, ts, factor, NOT coalesce(adj_close > 0, false) AS estimated, open * factor AS adjusted_open,
       high * factor AS adjusted_high, low * factor AS adjusted_low, close * factor AS adjusted_close,
       close * factor / first(close * factor) OVER (PARTITION BY symbol ORDER BY ts) AS growth,
       CASE WHEN step > 1.2 OR step < 0.8 THEN 'split' WHEN step > 1.003 THEN 'payout' ELSE 'none' END AS action
FROM stepped
