WITH kept AS (
    SELECT *
    FROM upload_lines f
    WHERE in_landing
      AND modified_ts > TIMESTAMPTZ '2026-08-03 00:00:00+00'
      AND NOT EXISTS (FROM seen_files s WHERE s.object_key = f.object_key AND s.etag = f.etag)
    QUALIFY row_number() OVER (PARTITION BY object_key, etag ORDER BY modified_ts, upload_id) = 1
)
SELECT
    upload_id,
    row_number() OVER (ORDER BY modified_ts, object_key, upload_id) AS queue_position,
    object_key, etag, modified_ts, source_file_name, batch_id
FROM kept
