SELECT * EXCLUDE (queue_position), transaction_time::DATE AS transaction_date
FROM export_review_queue
