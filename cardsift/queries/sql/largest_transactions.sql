SELECT
    (row_number() OVER (
        ORDER BY transaction_amount DESC, review_transaction_id, review_score DESC
    ))::INT AS report_position,
    review_transaction_id, transaction_time, transaction_amount, amount_range, time_segment,
    review_priority, review_score
FROM review_queue
QUALIFY report_position <= 20
