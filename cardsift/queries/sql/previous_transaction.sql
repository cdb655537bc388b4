SELECT
    batch_id, source_file, transaction_id, transaction_timestamp, amount,
    lag(transaction_timestamp) OVER in_sequence AS previous_transaction_timestamp,
    lag(amount) OVER in_sequence AS previous_amount
FROM valid_rows
WINDOW in_sequence AS (PARTITION BY batch_id, source_file ORDER BY time, transaction_id)
