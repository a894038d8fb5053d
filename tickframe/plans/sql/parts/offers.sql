SELECT symbol, fee, endpoint, response_id FROM $profiles
WHERE fee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY endpoint = 'fund_info' DESC, response_id DESC) = 1
