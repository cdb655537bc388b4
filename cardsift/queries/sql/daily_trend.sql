SELECT
    filter_id, transaction_date,
    count(*) AS transaction_count,
    sum(transaction_amount)::DECIMAL(28, 2) AS transaction_amount
FROM filter_queue
GROUP BY ALL
