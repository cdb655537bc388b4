WITH gaps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY pattern ORDER BY time, transaction_id) AS gap
    FROM (SELECT DISTINCT ON (transaction_id) * FROM valid_rows)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 300) OVER (PARTITION BY pattern ORDER BY time, transaction_id)
            AS episode
    FROM gaps
)
SELECT
    first(transaction_id ORDER BY time, transaction_id) AS first_transaction_id,
    min(transaction_timestamp) AS started_at,
    max(transaction_timestamp) AS ended_at,
    amount,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS transaction_amount,
    count(*) FILTER (class = 1) AS historical_fraud_count
FROM numbered
GROUP BY pattern, amount, episode
HAVING count(*) > 1
