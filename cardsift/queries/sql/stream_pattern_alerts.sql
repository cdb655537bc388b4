SELECT batch_id, source_file, transaction_id, transaction_timestamp, amount
FROM valid_rows
JOIN repeated_pattern USING (batch_id, source_file, transaction_id)
WHERE repeated_anonymized_pattern_flag
