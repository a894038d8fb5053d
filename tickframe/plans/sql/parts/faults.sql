SELECT response_id, "position", rule, category, symbol, ts
FROM (
    SELECT *, ts IS NULL OR open + high + low + close + volume + adj_close IS NULL AS unreadable
    FROM $fetched
    WHERE endpoint = 'daily_envelope'
),
LATERAL (VALUES
    ('unreadable', 'type', unreadable),
    ('open_not_positive', 'constraint', NOT unreadable AND open <= 0),
    ('negative_volume', 'constraint', NOT unreadable AND volume < 0),
    ('high_too_low', 'business', NOT unreadable AND (high < open OR high < close)),
    ('low_too_high', 'business', NOT unreadable AND (low > open OR low > close))
) rules (rule, category, broken)
WHERE broken
