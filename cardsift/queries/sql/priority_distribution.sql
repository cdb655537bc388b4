SELECT
    batch_id, source_file, review_priority,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS transaction_amount
FROM valid_rows
JOIN review_queue ON review_transaction_id = transaction_id
GROUP BY ALL
