SELECT DISTINCT ON (source_file_name)
    source_file_name, source_s3_uri, batch_id, run_id, status, source_row_count, bronze_row_count,
    started_ts, completed_ts, left(error_message, 4000) AS error_message
FROM file_audit
ORDER BY started_ts DESC, run_id DESC, status DESC
