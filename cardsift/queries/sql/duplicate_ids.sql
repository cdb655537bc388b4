SELECT
    transaction_id, count(*) AS batch_count, amount,
    (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM valid_rows
GROUP BY transaction_id, amount
HAVING count(*) > 1
