WITH stored AS (
    SELECT source_s3_uri, batch_id, count(*) AS row_count FROM bronze_transactions GROUP BY ALL
), committed AS (
    SELECT DISTINCT source_s3_uri, batch_id, status FROM file_audit WHERE status = 'SUCCESS'
)
SELECT
    source_s3_uri, batch_id,
    CASE WHEN upload_id IS NULL THEN 'UNTOUCHED'
         WHEN status = 'SUCCESS' THEN 'SKIPPED'
         WHEN row_count > 0 THEN 'REPLACED'
         ELSE 'LOADED' END AS action,
    coalesce(row_count, 0) AS rows_before,
    if(action IN ('REPLACED', 'LOADED'), data_line_count, rows_before) AS rows_after
FROM offered_loads
FULL JOIN stored USING (source_s3_uri, batch_id)
LEFT JOIN committed USING (source_s3_uri, batch_id)
