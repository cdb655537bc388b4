SELECT
    time_of_day AS time_segment, shown_as AS review_priority,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS transaction_amount
FROM (SELECT *, unnest([review_priority, 'All']) AS shown_as FROM silver_transform)
GROUP BY time_of_day, shown_as
