WITH split AS (
    SELECT *, upper(venue_symbol) AS spelling, exchange IN ('upbit', 'bithumb', 'korbit', 'coinone') AS korean,
           string_split(spelling, if(exchange IN ('bithumb', 'korbit'), '_', '-')) AS pieces,
           CASE WHEN exchange = 'upbit' AND len(pieces) = 2 THEN list_reverse(pieces)
                WHEN (korean OR exchange = 'okx' AND pieces[2] = 'USDT') AND len(pieces) = 2 THEN pieces
                WHEN exchange IN ('binance', 'bybit') AND ends_with(spelling, 'USDT')
                THEN [left(spelling, length(spelling) - 4), 'USDT'] END AS pair
    FROM $quotes
)
SELECT event_no, exchange, coalesce(pair[1] || '-' || if(korean, pair[2], 'USD'), venue_symbol) AS symbol,
       coalesce(pair[1], venue_symbol) AS base, coalesce(pair[2], '') AS quote, if(korean, 'KR', 'GLOBAL') AS region,
       'SPOT' AS venue_type, 'A' AS instance, seq, best_bid, best_ask, mid_price, spread_bps,
       epoch_us(recv_ts) / 1e6 AS recv_ts_s, raw AS raw_json, event_ts AS ts
FROM split
