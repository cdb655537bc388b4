-- The mean and the percentage are rounded half-up in integer arithmetic.
SELECT
    transaction_date,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS transaction_amount,
    ((((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(28, 0) * 0.000001)
        ::DECIMAL(22, 6) AS average_transaction_amount,
    min(amount) AS minimum_transaction_amount,
    max(amount) AS maximum_transaction_amount,
    count(*) FILTER (class = 1) AS historical_fraud_count,
    count(*) FILTER (class = 0) AS historical_legitimate_count,
    (((20000 * historical_fraud_count + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(5, 2)
        AS historical_fraud_percentage,
    count(*) FILTER (review_priority = 'High') AS high_review_priority_count,
    count(*) FILTER (review_priority = 'Medium') AS medium_review_priority_count,
    count(*) FILTER (review_priority = 'Low') AS low_review_priority_count,
    count(*) FILTER (rapid_repeat_flag) AS rapid_repeat_count
FROM silver_transform
GROUP BY transaction_date
