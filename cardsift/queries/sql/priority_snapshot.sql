SELECT
    filter_id, review_priority,
    count(review_transaction_id) AS transaction_count,
    coalesce(sum(q.transaction_amount), 0)::DECIMAL(28, 2) AS transaction_amount
FROM queue_filters
CROSS JOIN (SELECT unnest(['High', 'Medium', 'Low']) AS review_priority)
LEFT JOIN filter_queue q USING (filter_id, review_priority)
GROUP BY ALL
