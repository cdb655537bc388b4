-- Batches first loaded before September are published in one write, and all others in a second.
WITH batches AS (
    SELECT
        count(*) AS row_count,
        min(load_ts) < TIMESTAMPTZ '2026-09-01 00:00:00+00' AS in_first_write,
        unnest(list(DISTINCT transaction_date)) AS transaction_date
    FROM valid_rows
    GROUP BY batch_id, source_file
)
SELECT
    transaction_date,
    count(*) AS batch_count,
    sum(row_count)::BIGINT AS batch_row_count,
    count(DISTINCT in_first_write) AS write_count
FROM batches
GROUP BY ALL
