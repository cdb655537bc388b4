WITH listed AS (
    SELECT object_key, trim(etag, '"') AS etag FROM landing_files
), versions AS (
    SELECT *, 's3://intake.example/' || object_key AS uri, 's3_' || left(etag, 12) AS batch_id
    FROM (SELECT * FROM listed UNION SELECT object_key, etag FROM seen_files)
    WHERE starts_with(object_key, 'landing/') AND NOT ends_with(object_key, '/')
), traced AS (
    SELECT
        *,
        (SELECT list(status) FROM file_audit a
         WHERE a.source_s3_uri = v.uri AND a.batch_id = v.batch_id) AS loads,
        (SELECT list(status) FROM batch_audit a
         WHERE a.source_s3_uri = v.uri AND a.batch_id = v.batch_id) AS builds,
        EXISTS (FROM listed o WHERE o.object_key = v.object_key AND o.etag = v.etag) AS in_landing,
        EXISTS (FROM seen_files o WHERE o.object_key = v.object_key AND o.etag = v.etag) AS is_seen,
        EXISTS (FROM pending_files o WHERE o.object_key = v.object_key AND o.etag = v.etag)
            AS is_pending
    FROM versions v
)
SELECT
    object_key, etag, batch_id, in_landing,
    CASE WHEN list_contains(loads, 'SUCCESS') AND list_contains(builds, 'SUCCESS')
         THEN 'SILVER_DONE'
         WHEN list_contains(loads, 'SUCCESS') THEN 'BRONZE_DONE'
         WHEN list_contains(loads, 'DUPLICATE_CONTENT') THEN 'DUPLICATE_CONTENT'
         WHEN list_contains(loads, 'FAILED') THEN 'FAILED'
         WHEN list_contains(loads, 'RUNNING') THEN 'RUNNING'
         ELSE 'NOT_STARTED' END AS stage,
    CASE WHEN is_pending THEN 'PENDING'
         WHEN NOT is_seen THEN 'IGNORED'
         WHEN stage IN ('BRONZE_DONE', 'RUNNING', 'NOT_STARTED') THEN 'STRANDED'
         WHEN in_landing THEN 'UNMOVED'
         ELSE 'PASS' END AS result
FROM traced
