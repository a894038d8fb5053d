SELECT DISTINCT symbol FROM $stored ORDER BY symbol
