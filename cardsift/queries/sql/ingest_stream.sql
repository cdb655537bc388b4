WITH served AS (
    SELECT upload_id, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM read_landing_csv WHERE COLUMNS(*) IS NOT NULL)
    WHERE amount >= 0 AND class IN (0, 1)
    GROUP BY ALL
)
SELECT
    upload_id, g.batch_id,
    CASE WHEN outcome <> 'ACCEPTED' THEN outcome
         WHEN row_count > 0 THEN 'SUCCESS'
         ELSE 'FAILED' END AS status,
    CASE WHEN outcome = 'ACCEPTED' THEN len(lines) - 1 END AS bronze_row_count,
    CASE WHEN outcome = 'ACCEPTED' THEN coalesce(row_count, 0) END AS serving_row_count,
    CASE status WHEN 'SUCCESS' THEN 'archive/'
                WHEN 'DUPLICATE_CONTENT' THEN 'reject/duplicates/'
                ELSE 'reject/validation_failed/' END || object_key[9:] AS routed_key
FROM landing_file_gate g
JOIN upload_lines USING (upload_id)
LEFT JOIN served USING (upload_id)
