SELECT
    reason AS rule_reason,
    count(*) FILTER (holds) AS fired_count,
    count(*) FILTER (holds AND class = 1) AS fraud_count,
    fraud_count / nullif(fired_count, 0) AS hit_rate,
    fraud_count / nullif(sum(class), 0) AS recall,
    hit_rate / nullif(avg(class), 0) AS lift
FROM score_rules
LEFT JOIN rule_outcomes USING (reason)
GROUP BY reason
