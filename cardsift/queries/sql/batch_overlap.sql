WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, source_file) AS size FROM valid_rows
)
SELECT
    a.batch_id, a.source_file, b.batch_id AS other_batch_id, b.source_file AS other_source_file,
    count(*) AS shared_count,
    sum(a.amount)::DECIMAL(28, 2) AS shared_amount,
    count(*) / min(least(a.size, b.size)) AS containment
FROM sized a
JOIN sized b USING (transaction_id)
WHERE [a.batch_id, a.source_file] < [b.batch_id, b.source_file]
GROUP BY ALL
