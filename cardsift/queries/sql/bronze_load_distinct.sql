WITH judged AS (
    SELECT
        upload_id, source_file_name, data_line_count,
        CASE WHEN source_file_name IN (
                 SELECT source_file_name FROM file_audit WHERE status = 'SUCCESS'
             )
               OR bool_or(verdict = 'OK') OVER (
                      PARTITION BY source_file_name ORDER BY modified_ts, object_key, upload_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                  ) THEN 'SKIPPED'
             WHEN verdict = 'OK' THEN 'SUCCESS'
             ELSE 'FAILED' END AS status
    FROM upload_lines
    JOIN check_file_schemas USING (upload_id)
    WHERE in_landing
), stored AS (
    SELECT upload_id, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM read_landing_csv)
    GROUP BY ALL
)
SELECT
    upload_id, source_file_name, status,
    CASE WHEN status = 'SUCCESS' THEN data_line_count END AS source_row_count,
    CASE WHEN status = 'SUCCESS' THEN row_count END AS bronze_row_count
FROM judged
LEFT JOIN stored USING (upload_id)
