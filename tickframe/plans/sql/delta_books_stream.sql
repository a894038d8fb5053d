SELECT * EXCLUDE (kind, event_ts, seq) FROM $books WHERE kind = 'delta'
