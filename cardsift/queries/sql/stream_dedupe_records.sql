SELECT DISTINCT transaction_id, transaction_timestamp, amount, class
FROM valid_rows
