SELECT response_id, symbol, endpoint, document ->> '/0/companyName' AS name,
       coalesce(nullif($number(document ->> '/0/expenseRatio'), 0), nullif($number(document ->> '/0/managementFee'), 0))
           AS fee
FROM $responses
WHERE status_code = 200 AND endpoint IN ('fund_info', 'profile') AND json_array_length(document) > 0
