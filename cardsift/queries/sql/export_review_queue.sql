SELECT
    place AS queue_position,
    review_transaction_id, transaction_time, transaction_amount, amount_range, time_segment,
    time_window, rapid_repeat_indicator::INT AS rapid_repeat_indicator, amount_deviation_score,
    amount_percentile_rank, review_priority
FROM ordered_queue
