SELECT
    batch_id, source_file, 'SUCCESS' AS status,
    bronze_rows AS bronze_row_count,
    bronze_rows - distinct_rows AS duplicate_rows_removed,
    distinct_rows - silver_rows AS invalid_rows_removed,
    silver_rows AS silver_row_count
FROM committed_batches b
WHERE NOT EXISTS (
    FROM batch_audit a
    WHERE a.batch_id = b.batch_id AND a.source_file_name = b.source_file AND a.status = 'SUCCESS'
)
