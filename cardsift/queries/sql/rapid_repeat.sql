SELECT
    batch_id, source_file, transaction_id,
    (previous_amount = amount
     AND previous_transaction_timestamp + INTERVAL 10 SECONDS >= transaction_timestamp) IS TRUE
        AS rapid_repeat_flag
FROM previous_transaction
