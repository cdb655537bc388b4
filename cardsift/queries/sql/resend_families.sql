WITH RECURSIVE links AS (
    SELECT DISTINCT [a.batch_id, a.source_file] AS batch, [b.batch_id, b.source_file] AS other
    FROM valid_rows a
    JOIN valid_rows b USING (transaction_id)
), reachable AS (
    SELECT batch, other FROM links
    UNION
    SELECT r.batch, l.other FROM reachable r JOIN links l ON l.batch = r.other
)
SELECT
    batch[1] AS batch_id, batch[2] AS source_file,
    min(other)[1] AS family_batch_id, min(other)[2] AS family_source_file,
    count(*) AS family_size
FROM reachable
GROUP BY batch
