SELECT * EXCLUDE (change, change_percent) FROM $fetched WHERE endpoint <> 'klines'
