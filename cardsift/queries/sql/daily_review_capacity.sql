SELECT
    transaction_date,
    count(*) AS transaction_count,
    count(*) FILTER (reviewed) AS reviewed_count,
    count(*) FILTER (reviewed AND class = 1) AS reviewed_fraud_count,
    count(*) FILTER (NOT reviewed AND class = 1) AS missed_fraud_count,
    coalesce(sum(transaction_amount) FILTER (NOT reviewed AND class = 1), 0)::DECIMAL(28, 2)
        AS missed_fraud_amount,
    count(*) FILTER (NOT reviewed AND review_priority = 'High') AS unreviewed_high_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_date ORDER BY place) <= 100 AS reviewed
    FROM ordered_queue
)
GROUP BY ALL
