SELECT
    filter_id,
    count(review_transaction_id) AS transaction_count,
    coalesce(sum(q.transaction_amount), 0)::DECIMAL(28, 2) AS transaction_amount,
    count(*) FILTER (review_priority = 'High') AS high_count,
    count(*) FILTER (review_priority = 'Medium') AS medium_count,
    count(*) FILTER (rapid_repeat_indicator = 1) AS rapid_repeat_count
FROM queue_filters
LEFT JOIN filter_queue q USING (filter_id)
GROUP BY ALL
