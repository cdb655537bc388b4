WITH aged AS (
    SELECT *, min(load_ts) OVER (PARTITION BY batch_id, source_file) AS loaded_at
    FROM silver_transform
), superseded AS (
    SELECT DISTINCT old.batch_id, old.source_file, true AS is_gone
    FROM aged old
    JOIN aged new USING (source_file, transaction_id)
    WHERE new.loaded_at > old.loaded_at
), judged AS (
    SELECT *, is_gone IS NULL AS stays FROM aged LEFT JOIN superseded USING (batch_id, source_file)
)
SELECT
    transaction_date,
    count(*) FILTER (NOT stays) AS withdrawn_count,
    coalesce(sum(amount) FILTER (NOT stays), 0)::DECIMAL(28, 2) AS withdrawn_amount,
    count(*) FILTER (stays) AS transaction_count,
    coalesce(sum(amount) FILTER (stays), 0)::DECIMAL(28, 2) AS transaction_amount,
    min(amount) FILTER (stays) AS minimum_transaction_amount,
    max(amount) FILTER (stays) AS maximum_transaction_amount,
    count(*) FILTER (stays AND class = 1) AS historical_fraud_count,
    count(*) FILTER (stays AND review_priority = 'High') AS high_review_priority_count
FROM judged
GROUP BY transaction_date
