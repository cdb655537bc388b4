WITH facts AS (
    SELECT *
    FROM pending_files
    JOIN flag_duplicate_files USING (upload_id)
    JOIN check_file_schemas USING (upload_id)
), judged AS (
    SELECT
        *,
        CASE WHEN is_duplicate OR EXISTS (
                 FROM facts earlier
                 WHERE earlier.content_sha256 = f.content_sha256
                   AND earlier.queue_position < f.queue_position
                   AND earlier.verdict = 'OK' AND NOT earlier.is_duplicate
             ) THEN 'DUPLICATE_CONTENT'
             WHEN verdict <> 'OK' THEN 'FAILED'
             ELSE 'ACCEPTED' END AS outcome
    FROM facts f
)
SELECT
    upload_id, source_file_name, batch_id,
    if(outcome = 'DUPLICATE_CONTENT', 'duplicate_', 'bronze_') || batch_id AS run_id,
    outcome,
    CASE outcome WHEN 'DUPLICATE_CONTENT' THEN 'reject/duplicates/'
                 WHEN 'FAILED' THEN 'reject/validation_failed/' END || object_key[9:] AS routed_key
FROM judged
