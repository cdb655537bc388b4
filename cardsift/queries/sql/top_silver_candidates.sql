SELECT
    batch_id, source_file,
    (row_number() OVER (
        PARTITION BY batch_id, source_file
        ORDER BY list_position(['High', 'Medium', 'Low'], review_priority), rapid_repeat_flag DESC,
            amount DESC, time DESC, transaction_id
    ))::INT AS report_position,
    transaction_id, transaction_timestamp, amount, amount_bucket, time_of_day, time_band,
    rapid_repeat_flag, repeated_anonymized_pattern_flag, amount_outlier_flag, review_priority
FROM silver_transform
QUALIFY report_position <= 100
