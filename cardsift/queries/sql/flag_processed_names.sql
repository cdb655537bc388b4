SELECT
    upload_id, source_file_name,
    source_file_name IN (SELECT source_file_name FROM file_audit WHERE status = 'SUCCESS')
        AS is_processed
FROM upload_lines
WHERE in_landing
