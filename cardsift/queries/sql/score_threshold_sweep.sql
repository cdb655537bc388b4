SELECT
    threshold::INT AS threshold,
    count(class) AS flagged_count,
    count(*) FILTER (class = 1) AS fraud_count,
    coalesce(sum(amount) FILTER (class = 1), 0)::DECIMAL(28, 2) AS fraud_amount,
    fraud_count / nullif(flagged_count, 0) AS hit_rate,
    fraud_count / (SELECT nullif(count(*), 0) FROM valid_rows WHERE class = 1) AS recall,
    (flagged_count - fraud_count) / (SELECT nullif(count(*), 0) FROM valid_rows WHERE class = 0)
        AS false_alarm_rate
FROM range(10) AS thresholds (threshold)
LEFT JOIN silver_transform ON review_score >= threshold
GROUP BY thresholds.threshold
