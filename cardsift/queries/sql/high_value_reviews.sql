SELECT
    (row_number() OVER (ORDER BY review_score DESC, review_transaction_id))::INT AS report_position,
    review_transaction_id, transaction_time, transaction_amount, time_segment, review_priority,
    review_score
FROM review_queue
WHERE review_priority = 'High' AND time_segment = 'Morning' AND transaction_amount > 500
QUALIFY report_position <= 100
