-- One row per transaction and scoring rule: whether the rule holds.
SELECT
    batch_id, source_file, transaction_id, class, place, reason, points,
    [
        rapid_repeat_flag,
        repeated_anonymized_pattern_flag,
        amount_bucket LIKE 'Very %',
        amount_outlier_flag,
        amount_bucket LIKE 'Very %' AND time_of_day = 'Night',
        rapid_repeat_flag AND time_band = 'Business Hours'
    ][place] AS holds
FROM valid_rows
JOIN rapid_repeat USING (batch_id, source_file, transaction_id)
JOIN repeated_pattern USING (batch_id, source_file, transaction_id)
JOIN amount_z_score USING (batch_id, source_file, transaction_id)
CROSS JOIN score_rules
