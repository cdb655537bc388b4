SELECT
    min(transaction_time)::DATE AS first_date,
    max(transaction_time)::DATE AS latest_date,
    min(transaction_amount) AS minimum_amount,
    max(transaction_amount) AS maximum_amount
FROM review_queue
