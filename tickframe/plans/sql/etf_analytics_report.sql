WITH fits AS (
    SELECT own.symbol, count(*) AS n, if(min(market.r) < max(market.r), regr_slope(own.r, market.r), 0) AS slope,
           avg(own.r) - slope * avg(market.r) AS intercept
    FROM $fund_returns own
    JOIN $fund_returns market USING (ts)
    WHERE market.symbol = 'SPY' AND own.symbol <> 'SPY' AND own.r + market.r IS NOT NULL
    GROUP BY own.symbol
),
betas AS (SELECT slope FROM fits WHERE n >= 20 UNION ALL SELECT DISTINCT 1 FROM $fund_daily WHERE symbol = 'SPY')
SELECT count(DISTINCT symbol) AS symbols, min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT count(*) FROM betas) AS betas, (SELECT avg(slope) FROM betas) AS avg_beta,
       (SELECT count(*) FROM fits WHERE n >= 30) AS regressions,
       (SELECT count(*) FROM fits WHERE n >= 30 AND round(intercept, 15) > 0) AS positive_alphas,
       (SELECT count(*) FROM $fund_pair_correlations WHERE symbol1 < symbol2 AND abs(correlation) > 0.8)
           AS high_correlation_pairs,
       (SELECT count(*) FROM $signals) AS pair_signals,
       count(*) FILTER (abs(r) > 0.03) AS significant_events
FROM $fund_returns
