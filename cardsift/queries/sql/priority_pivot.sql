SELECT
    filter_id, dimension, dimension_value,
    count(*) FILTER (review_priority = 'High') AS high_count,
    count(*) FILTER (review_priority = 'Medium') AS medium_count,
    count(*) FILTER (review_priority = 'Low') AS low_count
FROM (
    SELECT
        filter_id, review_priority,
        unnest(['time_window', 'time_segment', 'transaction_date']) AS dimension,
        unnest([time_window, time_segment, transaction_date::VARCHAR]) AS dimension_value
    FROM filter_queue
)
GROUP BY ALL
