SELECT
    batch_id, source_file, transaction_id, k.has_nulls, k.is_valid_amount, k.is_valid_class,
    coalesce(r.validation_status, 'VALID') AS validation_status,
    coalesce(r.validation_reason, 'VALID') AS validation_reason
FROM kept_rows k
LEFT JOIN rejected_rows r USING (batch_id, source_file, transaction_id)
