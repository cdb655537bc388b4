SELECT
    if(known_sha256 IS NULL, 'BYTES', 'AUDIT') AS hash_source,
    outcome,
    count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes
FROM landing_file_gate
JOIN flag_duplicate_files USING (upload_id)
JOIN landing_files USING (upload_id)
GROUP BY ALL
