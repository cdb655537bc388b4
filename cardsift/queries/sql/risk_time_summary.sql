SELECT
    time_of_day AS time_segment, time_band AS time_window, amount_bucket AS amount_range,
    review_priority,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS transaction_amount,
    ((((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(28, 0) * 0.000001)
        ::DECIMAL(22, 6) AS average_transaction_amount,
    count(*) FILTER (rapid_repeat_flag) AS rapid_repeat_count,
    count(*) FILTER (repeated_anonymized_pattern_flag) AS repeated_pattern_count,
    count(*) FILTER (class = 1) AS historical_fraud_count,
    avg(amount_z_score) AS average_amount_z_score,
    avg(amount_percentile) AS average_amount_percentile
FROM silver_transform
GROUP BY ALL
