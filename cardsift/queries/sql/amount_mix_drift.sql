WITH counts AS (
    SELECT batch_id, source_file, amount_bucket, count(transaction_id) AS n
    FROM (SELECT DISTINCT batch_id, source_file FROM valid_rows)
    CROSS JOIN (SELECT unnest(['Very Low', 'Low', 'Medium', 'High', 'Very High']) AS amount_bucket)
    LEFT JOIN valid_rows USING (batch_id, source_file, amount_bucket)
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        (n + 1) / (sum(n) OVER (PARTITION BY batch_id, source_file) + 5) AS p,
        (sum(n) OVER (PARTITION BY amount_bucket) + 1) / (sum(n) OVER () + 5) AS q
    FROM counts
)
SELECT
    batch_id, source_file,
    sum(n)::BIGINT AS transaction_count,
    sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
