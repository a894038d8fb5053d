SELECT symbol, coalesce(fee, expense_ratio) AS expense_ratio,
       coalesce(endpoint, CASE WHEN expense_ratio IS NULL THEN 'none' ELSE 'static' END) AS fee_source, response_id
FROM funds
LEFT JOIN $offers USING (symbol)
