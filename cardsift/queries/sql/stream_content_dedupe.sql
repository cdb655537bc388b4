SELECT
    f.content_sha256,
    count(*) AS upload_count,
    bool_or(NOT is_duplicate)::BIGINT AS accepted_count,
    upload_count - accepted_count AS duplicate_count
FROM upload_lines f
JOIN check_file_schemas USING (upload_id)
JOIN flag_duplicate_files USING (upload_id)
WHERE in_landing AND verdict = 'OK'
GROUP BY f.content_sha256
