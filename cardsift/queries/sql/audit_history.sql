SELECT
    batch_id, source_file_name,
    rank() OVER (PARTITION BY batch_id, source_file_name ORDER BY started_ts DESC) AS recency_rank,
    status, bronze_row_count, silver_row_count,
    bronze_row_count - silver_row_count AS rows_removed,
    started_ts, completed_ts, error_message
FROM batch_audit
