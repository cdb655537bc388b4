WITH stored AS (
    SELECT source_s3_uri, batch_id, count(*) AS row_count FROM bronze_transactions GROUP BY ALL
), claims AS (
    SELECT *
    FROM file_audit
    WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (
        PARTITION BY source_s3_uri, batch_id
        ORDER BY completed_ts DESC NULLS LAST, bronze_row_count DESC NULLS LAST
    ) = 1
)
SELECT
    source_s3_uri, batch_id,
    coalesce(row_count, 0) AS actual_row_count,
    bronze_row_count AS audit_row_count,
    CASE WHEN status IS NULL THEN 'UNCOMMITTED'
         WHEN actual_row_count = audit_row_count THEN 'PASS'
         ELSE 'FAIL' END AS result
FROM stored
FULL JOIN claims USING (source_s3_uri, batch_id)
