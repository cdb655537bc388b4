WITH records AS (
    SELECT * FROM file_audit
    UNION ALL BY NAME
    SELECT
        *, event_ts AS started_ts,
        CASE WHEN status IN ('SUCCESS', 'FAILED') THEN event_ts END AS completed_ts
    FROM load_events
)
SELECT
    source_file_name, source_s3_uri, batch_id, run_id, status, source_row_count, bronze_row_count,
    started_ts, completed_ts, left(error_message, 4000) AS error_message
FROM records
QUALIFY row_number() OVER (
    PARTITION BY source_file_name
    ORDER BY event_id DESC NULLS LAST, started_ts DESC, run_id DESC, status DESC
) = 1
