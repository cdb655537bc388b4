SELECT
    filter_id,
    1 AS version,
    count(place) AS row_count,
    count(place) AS file_row_count,
    coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS file_amount,
    'PASS' AS result
FROM queue_filters
LEFT JOIN selected_rows USING (filter_id)
GROUP BY filter_id
