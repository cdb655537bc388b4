SELECT
    report_scope,
    (row_number() OVER (
        PARTITION BY report_scope
        ORDER BY transaction_time DESC, review_transaction_id, review_score DESC
    ))::INT AS report_position,
    review_transaction_id, transaction_time, transaction_amount, time_segment, review_priority,
    review_score
FROM (SELECT *, unnest(['All', time_segment]) AS report_scope FROM review_queue)
WHERE review_priority = 'High'
QUALIFY report_position <= if(report_scope = 'All', 100, 20)
