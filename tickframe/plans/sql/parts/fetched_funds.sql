SELECT * FROM $fetched
WHERE endpoint = 'daily_envelope' AND ts IS NOT NULL AND symbol IN (SELECT symbol FROM funds)
QUALIFY $is_first_fetch
