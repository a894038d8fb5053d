SELECT path, nullif(cell['symbol'], '') AS symbol, $date(time) AS ts,
       nullif(coalesce(cell['name'], cell['etf_name']), '') AS name, nullif(cell['index_tracked'], '') AS index_tracked,
       $number(cell['expense_ratio']) AS expense_ratio, open, high, low, close, CAST(trunc(volume) AS BIGINT) AS volume,
       $number(adjusted) AS adj_close, $number(cell['vwap']) AS vwap
FROM (
    SELECT *, coalesce(cell['timestamp'], cell['ts'], cell['datetime'], cell['date']) AS time,
           coalesce(cell['adj_close'], cell['adjClose']) AS adjusted
    FROM $lines
)
WHERE path LIKE 'legacy/%' AND $date(time) IS NOT NULL
