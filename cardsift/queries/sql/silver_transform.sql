SELECT
    transaction_id, transaction_timestamp, transaction_date, transaction_hour, time_of_day,
    time_band, time, COLUMNS('^feature_'), v.amount, v.amount_bucket, amount_z_score,
    amount_percentile, amount_outlier_flag, class, fraud_label, has_nulls, is_valid_amount,
    is_valid_class, 'VALID' AS validation_status, 'VALID' AS validation_reason, rapid_repeat_flag,
    repeated_anonymized_pattern_flag, review_score, review_priority, risk_reason, record_hash,
    load_ts, source_file, source_s3_uri, batch_id, ingestion_date, run_id
FROM valid_rows v
JOIN amount_percentile p USING (batch_id, source_file, transaction_id)
JOIN amount_z_score z USING (batch_id, source_file, transaction_id)
JOIN rapid_repeat USING (batch_id, source_file, transaction_id)
JOIN repeated_pattern USING (batch_id, source_file, transaction_id)
JOIN review_score s USING (batch_id, source_file, transaction_id)
