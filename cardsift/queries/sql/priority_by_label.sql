SELECT
    batch_id, source_file, review_priority, fraud_label AS historical_label,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS transaction_amount
FROM silver_transform
GROUP BY ALL
