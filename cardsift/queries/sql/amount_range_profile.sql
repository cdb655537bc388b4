SELECT
    filter_id, amount_range,
    count(review_transaction_id) AS transaction_count,
    coalesce(sum(q.transaction_amount), 0)::DECIMAL(28, 2) AS transaction_amount,
    count(*) FILTER (review_priority = 'High') AS high_priority_count,
    min(q.transaction_amount) AS minimum_amount,
    max(q.transaction_amount) AS maximum_amount,
    coalesce(sum(q.transaction_amount), 0)::DOUBLE / 1000 AS transaction_amount_k,
    minimum_amount::DOUBLE / 1000 AS minimum_amount_k,
    maximum_amount::DOUBLE / 1000 AS maximum_amount_k
FROM queue_filters
CROSS JOIN (SELECT unnest(['Very Low', 'Low', 'Medium', 'High', 'Very High']) AS amount_range)
LEFT JOIN filter_queue q USING (filter_id, amount_range)
GROUP BY filter_id, amount_range
