WITH batches AS (
    SELECT
        batch_id, source_file,
        ((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) AS mean_in_millionths,
        CASE WHEN count(DISTINCT amount) > 1 THEN stddev_samp(amount) END AS deviation
    FROM valid_rows
    GROUP BY ALL
)
SELECT
    batch_id, source_file, transaction_id, amount,
    round((amount::DECIMAL(30, 2) * 1000000 - mean_in_millionths::DECIMAL(30, 0)) / deviation)
        / 1e6 + 0 AS amount_z_score,
    (abs(amount_z_score) >= 3) IS TRUE AS amount_outlier_flag
FROM valid_rows
JOIN batches USING (batch_id, source_file)
