SELECT symbol, name, index_tracked, expense_ratio, expense_ratio <= 0.20 AS low_fee,
       index_tracked IS NOT NULL AND row_number() OVER (PARTITION BY index_tracked ORDER BY expense_ratio, symbol) = 1
           AS cheapest_in_index
FROM funds
WHERE expense_ratio IS NOT NULL
QUALIFY low_fee OR cheapest_in_index
