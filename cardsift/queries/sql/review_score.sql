SELECT
    batch_id, source_file, transaction_id,
    sum(if(holds, points, 0))::INT AS review_score,
    if(review_score < 3, 'Low', if(review_score < 5, 'Medium', 'High')) AS review_priority,
    coalesce(string_agg(reason, '; ' ORDER BY place) FILTER (holds), 'No review indicators')
        AS risk_reason
FROM rule_outcomes
GROUP BY batch_id, source_file, transaction_id
