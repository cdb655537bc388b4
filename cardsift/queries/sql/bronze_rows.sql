-- Every Bronze row, and whether its load is committed.
SELECT
    *,
    EXISTS (
        FROM file_audit a
        WHERE a.source_s3_uri = b.source_s3_uri AND a.batch_id = b.batch_id AND a.status = 'SUCCESS'
    ) AS is_committed
FROM bronze_transactions b
