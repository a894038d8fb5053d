SELECT event_no, exchange, symbol, recv_ts,
       coalesce(epoch_us(recv_ts) - lag(epoch_us(recv_ts)) OVER book, 0) / 1e6 AS interval_s, best_bid, best_ask
FROM $quotes
WHERE exchange NOT IN ('binance', 'okx')
WINDOW book AS (PARTITION BY exchange, symbol ORDER BY event_no)
QUALIFY best_bid <> 0 AND best_ask <> 0
