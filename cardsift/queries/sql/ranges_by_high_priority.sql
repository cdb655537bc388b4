SELECT
    (row_number() OVER (ORDER BY high_review_priority_count DESC, amount_range))::INT
        AS report_position,
    amount_range, transaction_count, transaction_amount, high_review_priority_count
FROM amount_bucket_summary
