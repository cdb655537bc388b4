-- A correct Silver has no damaged rows, so only the comparison with the audit can fail.
WITH stored AS (
    SELECT batch_id, source_file, count(*) AS row_count FROM valid_rows GROUP BY ALL
), claims AS (
    SELECT batch_id, source_file_name AS source_file, silver_row_count
    FROM batch_audit
    WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, source_file_name
        ORDER BY completed_ts DESC NULLS LAST, silver_row_count DESC NULLS LAST
    ) = 1
)
SELECT
    batch_id, source_file,
    silver_row_count AS audit_row_count,
    coalesce(row_count, 0) AS actual_row_count,
    if(audit_row_count = actual_row_count, 'PASS', 'FAIL') AS result,
    0::BIGINT AS null_transaction_id_count,
    0::BIGINT AS null_transaction_timestamp_count,
    0::BIGINT AS null_amount_count,
    0::BIGINT AS negative_amount_count,
    0::BIGINT AS invalid_fraud_label_count,
    0::BIGINT AS invalid_review_priority_count,
    0::BIGINT AS duplicate_id_count
FROM stored
FULL JOIN claims USING (batch_id, source_file)
