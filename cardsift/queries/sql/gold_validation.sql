SELECT
    batch_id, source_file,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS transaction_amount,
    min(transaction_timestamp) AS first_transaction_time,
    max(transaction_timestamp) AS last_transaction_time,
    sum(shown)::BIGINT AS queue_row_count,
    if(sum(shown) = count(*), 'PASS', 'FAIL') AS result
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS shown FROM valid_rows)
GROUP BY ALL
