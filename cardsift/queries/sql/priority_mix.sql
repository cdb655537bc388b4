SELECT
    filter_id, dimension, dimension_value,
    unnest(['High', 'Medium', 'Low']) AS review_priority,
    unnest([high_count, medium_count, low_count]) AS transaction_count,
    unnest([high_count, medium_count, low_count]) / (high_count + medium_count + low_count) AS share
FROM priority_pivot
