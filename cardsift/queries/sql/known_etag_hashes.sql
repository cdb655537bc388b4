SELECT DISTINCT ON (source_etag) source_etag AS etag, content_sha256 AS known_sha256
FROM file_audit
WHERE status = 'SUCCESS'
  AND target_table = 'bronze.transactions_raw'
  AND source_etag IS NOT NULL
  AND content_sha256 IS NOT NULL
ORDER BY completed_ts DESC NULLS LAST, content_sha256 DESC
