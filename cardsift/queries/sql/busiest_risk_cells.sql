SELECT
    (row_number() OVER (
        ORDER BY transaction_count DESC, time_segment, time_window, amount_range, review_priority
    ))::INT AS report_position,
    time_segment, time_window, amount_range, review_priority, transaction_count, transaction_amount
FROM risk_time_summary
QUALIFY report_position <= 100
