WITH loaded AS (
    SELECT *
    FROM file_audit
    WHERE status = 'SUCCESS'
      AND target_table = 'bronze.transactions_raw'
      AND content_sha256 IS NOT NULL
), looked_up AS (
    SELECT
        upload_id, content_sha256,
        (SELECT a.content_sha256 FROM loaded a WHERE a.source_etag = f.etag
         ORDER BY a.completed_ts DESC NULLS LAST, a.content_sha256 DESC LIMIT 1) AS known_sha256,
        content_sha256 IN (SELECT content_sha256 FROM loaded) AS same_content
    FROM upload_lines f
)
SELECT
    upload_id, content_sha256, known_sha256,
    CASE WHEN known_sha256 IS NOT NULL THEN 'ETAG'
         WHEN same_content THEN 'CONTENT' END AS matched_by,
    known_sha256 IS NOT NULL OR same_content AS is_duplicate
FROM looked_up
