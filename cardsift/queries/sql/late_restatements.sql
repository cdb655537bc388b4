SELECT
    transaction_date, ingestion_date,
    (ingestion_date - transaction_date)::INT AS days_late,
    count(*) AS added_count,
    sum(amount)::DECIMAL(28, 2) AS added_amount,
    (sum(count(*)) OVER so_far)::BIGINT AS running_count,
    (sum(sum(amount)) OVER so_far)::DECIMAL(28, 2) AS running_amount
FROM valid_rows
GROUP BY transaction_date, ingestion_date
WINDOW so_far AS (PARTITION BY transaction_date ORDER BY ingestion_date)
