-- Rounded half-up in integer arithmetic.
SELECT
    batch_id, source_file, transaction_id, amount, amount_bucket,
    ((2000000 * smaller + others) // (2 * others)) / 1e6 AS amount_percentile
FROM (
    SELECT
        *,
        rank() OVER (batch ORDER BY amount) - 1 AS smaller,
        greatest(count(*) OVER batch - 1, 1) AS others
    FROM valid_rows
    WINDOW batch AS (PARTITION BY batch_id, source_file)
)
