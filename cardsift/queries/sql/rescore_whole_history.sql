WITH history AS (
    SELECT
        transaction_id, time, amount, pattern, time_of_day, time_band,
        amount_bucket LIKE 'Very %' AS is_extreme,
        max(review_score) AS batch_review_score,
        arg_max(review_priority, review_score) AS batch_priority
    FROM valid_rows
    JOIN review_score s USING (batch_id, source_file, transaction_id)
    GROUP BY ALL
), whole AS (
    SELECT
        greatest(count(*) - 1, 1) AS others,
        (((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(30, 0)
            AS mean_in_millionths,
        CASE WHEN count(DISTINCT amount) > 1 THEN stddev_samp(amount) END AS deviation
    FROM history
), measured AS (
    SELECT
        *,
        ((2000000 * (rank() OVER (ORDER BY amount) - 1) + others) // (2 * others)) / 1e6
            AS amount_percentile,
        round((amount::DECIMAL(30, 2) * 1000000 - mean_in_millionths) / deviation) / 1e6 + 0
            AS amount_z_score,
        (lag(amount) OVER in_sequence = amount AND time - lag(time) OVER in_sequence <= 10) IS TRUE
            AS is_rapid,
        count(*) OVER (PARTITION BY pattern ORDER BY time RANGE 300 PRECEDING) > 1 AS is_repeated
    FROM history
    CROSS JOIN whole
    WINDOW in_sequence AS (ORDER BY time, transaction_id)
)
SELECT
    transaction_id, amount_percentile, amount_z_score,
    is_rapid AS rapid_repeat_flag,
    is_repeated AS repeated_anonymized_pattern_flag,
    is_rapid::INT * if(time_band = 'Business Hours', 4, 3)
        + is_repeated::INT * 2
        + is_extreme::INT * if(time_of_day = 'Night', 3, 2)
        + if(abs(amount_z_score) >= 3, 1, 0) AS review_score,
    if(review_score < 3, 'Low', if(review_score < 5, 'Medium', 'High')) AS review_priority,
    batch_review_score,
    batch_priority <> review_priority AS priority_changed
FROM measured
