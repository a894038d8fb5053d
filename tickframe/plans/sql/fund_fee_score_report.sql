WITH snapshot AS (
    SELECT cell['symbol'] AS symbol, ts, close, volume, cell['index_tracked'] AS index_tracked,
           $number(cell['expense_ratio']) AS expense_ratio
    FROM $lines
    WHERE path LIKE 'snapshots/%' AND cell['symbol'] <> '' AND ts IS NOT NULL
      AND split_part(path, '/', 2) = (SELECT max(split_part(path, '/', 2)) FROM bar_files WHERE path LIKE 'snapshots/%')
    QUALIFY row_number() OVER (PARTITION BY cell['symbol'], ts ORDER BY path, line) = 1
),
scores AS (
    SELECT symbol, index_tracked, expense_ratio, round(stddev_samp(r), 4) * sqrt(252) AS volatility_annual,
           round(avg(r), 4) * 252 AS annual_return,
           (arg_max(close, ts) FILTER (close > 0) / arg_min(close, ts) FILTER (close > 0) - 1) * 100 AS total_return,
           avg(volume) AS avg_volume, volatility_annual / nullif(expense_ratio + 0.01, 0) AS score
    FROM (SELECT *, $daily_return AS r FROM snapshot)
    WHERE index_tracked <> '' AND expense_ratio IS NOT NULL
    GROUP BY symbol, index_tracked, expense_ratio
)
SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, symbol, index_tracked, expense_ratio) AS rank,
       row_number() OVER (PARTITION BY index_tracked ORDER BY expense_ratio, symbol) = 1 AS cheapest_in_index
FROM scores
