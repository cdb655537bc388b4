SELECT
    *,
    coalesce(100 * metric_value / nullif(sum(metric_value) OVER series, 0), 0) AS percentage
FROM (
    SELECT
        filter_id,
        unnest(['transaction_count', 'transaction_amount']) AS metric,
        amount_range,
        unnest([transaction_count::DOUBLE, transaction_amount::DOUBLE]) AS metric_value
    FROM amount_range_profile
)
WINDOW series AS (PARTITION BY filter_id, metric)
