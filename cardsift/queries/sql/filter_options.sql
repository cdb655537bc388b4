SELECT
    dimension, option_value,
    (row_number() OVER (
        PARTITION BY dimension
        ORDER BY list_position(preferred, option_value) NULLS LAST, option_value
    ))::INT AS display_order
FROM (
    SELECT 'review_priority', review_priority, ['High', 'Medium', 'Low'] FROM review_queue
    UNION
    SELECT 'time_segment', time_segment, ['Morning', 'Afternoon', 'Evening', 'Night']
    FROM review_queue
    UNION
    SELECT 'time_window', time_window, ['Business Hours'] FROM review_queue
    UNION
    SELECT 'amount_range', amount_range, ['Very Low', 'Low', 'Medium', 'High', 'Very High']
    FROM review_queue
) AS options (dimension, option_value, preferred)
