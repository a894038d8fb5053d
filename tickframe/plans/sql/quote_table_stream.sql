SELECT * FROM $quote_rows
