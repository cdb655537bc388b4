-- The uploads that the Bronze loader takes: the first well-formed one of each URI and batch.
SELECT upload_id, source_s3_uri, batch_id, source_file_name, data_line_count
FROM upload_lines
JOIN check_file_schemas USING (upload_id)
WHERE in_landing AND verdict = 'OK'
QUALIFY row_number() OVER (PARTITION BY source_s3_uri, batch_id ORDER BY modified_ts, upload_id) = 1
