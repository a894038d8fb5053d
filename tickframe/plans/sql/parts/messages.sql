WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS m FROM frames
),
recognized (arrival, kind, venue, bids, asks, time, sequence) AS (
    SELECT arrival, 'delta', venue_symbol, m -> '/data/b', m -> '/data/a', m ->> '/data/E', m ->> '/data/u'
    FROM documents
    WHERE exchange = 'binance'
      AND (m ->> '/data/b') || (m ->> '/data/a') || (m ->> '/data/E') || (m ->> '/data/u') IS NOT NULL
    UNION ALL
    SELECT arrival, 'delta', venue_symbol, m -> '/data/b', m -> '/data/a', m ->> '/data/t', m ->> '/data/u'
    FROM documents
    WHERE exchange = 'bybit' AND starts_with(m ->> 'topic', 'orderbook.')
    UNION ALL
    SELECT arrival, 'reset', venue_symbol, m -> '/result/b', m -> '/result/a', NULL, m ->> '/result/u'
    FROM documents
    WHERE exchange = 'bybit' AND (m ->> 'topic') IS NULL AND (m ->> 'retCode') = '0'
    UNION ALL
    SELECT arrival, 'snapshot', m ->> '/arg/instId', m -> '/data/0/bids', m -> '/data/0/asks', m ->> '/data/0/ts',
           m ->> '/data/0/seqId'
    FROM documents
    WHERE exchange = 'okx' AND (m ->> 'event') IS NULL AND (m ->> '/arg/channel') = 'books5'
      AND (m ->> '/data/0/bids') || (m ->> '/data/0/asks') || (m ->> '/data/0/ts') IS NOT NULL
    UNION ALL
    SELECT arrival, 'snapshot', m ->> 'code', m -> 'orderbook_units', m -> 'orderbook_units', m ->> 'timestamp', NULL
    FROM documents
    WHERE exchange = 'upbit' AND (m ->> 'type') = 'orderbook'
    UNION ALL
    SELECT arrival, 'snapshot', m ->> '/content/symbol', m -> '/content/bids', m -> '/content/asks',
           m ->> '/content/datetime', NULL
    FROM documents
    WHERE exchange = 'bithumb' AND (m ->> 'type') = 'orderbookdepth'
    UNION ALL
    SELECT arrival, 'snapshot', (m ->> '/topic/target_currency') || '-' || (m ->> '/topic/quote_currency'),
           m -> '/data/bids', m -> '/data/asks', m ->> '/data/timestamp', NULL
    FROM documents
    WHERE exchange = 'coinone' AND (m ->> 'response_type') = 'DATA' AND (m ->> 'channel') = 'ORDERBOOK'
    UNION ALL
    SELECT arrival, 'snapshot', (m ->> 'channel')[11:], m -> '/data/bids', m -> '/data/asks',
           m ->> '/data/timestamp', NULL
    FROM documents
    WHERE exchange = 'korbit' AND starts_with(m ->> 'channel', 'orderbook:')
),
typed AS (
    SELECT arrival, exchange, recv_ts, payload, coalesce(json_type(m) = 'OBJECT', false) AS is_object, kind,
           venue AS venue_symbol, $levels('bid') AS bids, $levels('ask') AS asks,
           coalesce($integer(time), epoch_us(recv_ts) // 1000) AS millis, $integer(sequence) AS given_sequence,
           (time IS NULL OR $integer(time) IS NOT NULL) AND (sequence IS NULL OR $integer(sequence) IS NOT NULL)
               AS stamps_sound
    FROM documents
    LEFT JOIN recognized USING (arrival)
)
SELECT *, CAST(epoch_ms(millis) AS TIMESTAMPTZ) AS event_ts,
       coalesce(given_sequence, CASE WHEN exchange = 'okx' THEN 0 ELSE millis END) AS seq,
       stamps_sound AND len(list_filter(bids || asks, lambda level: level.price + level.size IS NULL)) = 0
           AS well_formed,
       (SELECT min(s.symbol) FROM subscriptions s
        WHERE s.exchange = typed.exchange AND upper(s.venue_symbol) = upper(typed.venue_symbol)) AS symbol
FROM typed
