WITH runs AS (
    SELECT
        run_id,
        arg_max(source_file_name, event_id) AS source_file_name,
        arg_max(source_s3_uri, event_id) AS source_s3_uri,
        arg_max(batch_id, event_id) AS batch_id,
        bool_or(status = 'SUCCESS') AS succeeded,
        count(DISTINCT event_id) FILTER (status = 'FAILED') AS failure_count
    FROM load_events
    GROUP BY run_id
)
SELECT
    run_id, source_file_name, source_s3_uri, batch_id,
    if(succeeded, 'SUCCESS', 'FAILED') AS outcome,
    failure_count,
    CASE WHEN regexp_matches(source_s3_uri, '^s3://[^/]+/landing/') THEN regexp_replace(
        source_s3_uri,
        '^(s3://[^/]+)/landing/',
        if(succeeded, '\1/archive/', '\1/reject/validation_failed/')
    ) END AS routed_s3_uri
FROM runs
WHERE succeeded OR failure_count >= 3
