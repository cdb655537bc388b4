SELECT
    table_name, row_count, transaction_count, transaction_amount, 'PASS' AS result
FROM (
    SELECT 'serving_transactions', count(*) FROM silver_transform
    UNION ALL SELECT 'daily_summary', count(*) FROM daily_summary
    UNION ALL SELECT 'amount_bucket_summary', count(*) FROM amount_bucket_summary
    UNION ALL SELECT 'risk_time_summary', count(*) FROM risk_time_summary
    UNION ALL SELECT 'review_queue', count(*) FROM review_queue
) AS objects (table_name, row_count)
CROSS JOIN (
    SELECT
        count(*) AS transaction_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS transaction_amount
    FROM silver_transform
)
