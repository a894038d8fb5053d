WITH quoted AS (SELECT *, left(symbol, length(symbol) - 4) AS base FROM $quotes WHERE mid_price IS NOT NULL)
SELECT won.event_no, won.exchange, won.base, won.mid_price AS krw_mid, dollar.event_no AS usd_event_no,
       dollar.mid_price AS usd_mid, won.mid_price / dollar.mid_price AS implied_rate,
       (epoch_us(won.recv_ts) - epoch_us(dollar.recv_ts)) / 1e6 AS age_s
FROM (SELECT * FROM quoted WHERE ends_with(symbol, '-KRW')) won
ASOF LEFT JOIN (SELECT * FROM quoted WHERE ends_with(symbol, '-USD')) dollar
  ON won.base = dollar.base AND won.event_no > dollar.event_no
