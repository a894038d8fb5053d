SELECT arrival, exchange, symbol, venue_symbol, kind, recv_ts, event_ts, seq, bids, asks
FROM $messages
WHERE kind IS NOT NULL AND well_formed AND symbol IS NOT NULL
