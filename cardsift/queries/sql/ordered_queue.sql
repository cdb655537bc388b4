-- The review queue with each row's place in review order, its date and its historical class.
SELECT
    row_number() OVER (
        ORDER BY list_position(['High', 'Medium', 'Low'], review_priority), rapid_repeat_flag DESC,
            amount_percentile DESC, time DESC, transaction_id, batch_id, source_file
    ) AS place,
    transaction_date, class,
    transaction_id AS review_transaction_id, transaction_timestamp AS transaction_time,
    amount AS transaction_amount, amount_bucket AS amount_range, time_of_day AS time_segment,
    time_band AS time_window, rapid_repeat_flag AS rapid_repeat_indicator,
    repeated_anonymized_pattern_flag AS repeated_pattern_indicator,
    amount_outlier_flag AS amount_outlier_indicator, amount_z_score AS amount_deviation_score,
    amount_percentile AS amount_percentile_rank, review_score, review_priority,
    risk_reason AS review_reason
FROM silver_transform
