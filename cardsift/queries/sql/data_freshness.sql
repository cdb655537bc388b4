SELECT max(transaction_date) AS latest_transaction_date
FROM valid_rows
