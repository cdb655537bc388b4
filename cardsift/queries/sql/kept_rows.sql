-- The earliest committed copy of each record in its batch, with its validation flags.
SELECT
    *,
    count(*) OVER copies AS copy_count,
    coalesce(amount >= 0, false) AS is_valid_amount,
    coalesce(class IN (0, 1), false) AS is_valid_class
FROM identified_rows
WHERE is_committed
WINDOW copies AS (PARTITION BY batch_id, source_file, transaction_id)
QUALIFY row_number() OVER (copies ORDER BY load_ts, run_id, source_s3_uri, ingestion_date) = 1
