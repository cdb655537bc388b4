-- The kept rows that are valid, standardized, with the features that need no other row.
WITH typed AS (
    SELECT
        * REPLACE (trunc(time)::BIGINT AS time, amount::VARCHAR::DECIMAL(18, 2) AS amount),
        v1 AS feature_01, v2 AS feature_02, v3 AS feature_03, v4 AS feature_04,
        v5 AS feature_05, v6 AS feature_06, v7 AS feature_07, v8 AS feature_08,
        v9 AS feature_09, v10 AS feature_10, v11 AS feature_11, v12 AS feature_12,
        v13 AS feature_13, v14 AS feature_14, v15 AS feature_15, v16 AS feature_16,
        v17 AS feature_17, v18 AS feature_18, v19 AS feature_19, v20 AS feature_20,
        v21 AS feature_21, v22 AS feature_22, v23 AS feature_23, v24 AS feature_24,
        v25 AS feature_25, v26 AS feature_26, v27 AS feature_27, v28 AS feature_28
    FROM kept_rows
    WHERE is_valid_amount AND is_valid_class AND NOT has_nulls
)
SELECT
    *,
    ['Legitimate', 'Fraud'][class + 1] AS fraud_label,
    TIMESTAMP '2026-08-01' + to_seconds(time) AS transaction_timestamp,
    transaction_timestamp::DATE AS transaction_date,
    hour(transaction_timestamp)::INT AS transaction_hour,
    ['Night', 'Morning', 'Afternoon', 'Evening', 'Night'][
        1 + len(list_filter([5, 12, 17, 21], lambda start: start <= transaction_hour))
    ] AS time_of_day,
    if(transaction_hour >= 9 AND transaction_hour < 18, 'Business Hours', 'Off Hours') AS time_band,
    ['Very Low', 'Low', 'Medium', 'High', 'Very High'][
        1 + len(list_filter([10, 50, 100, 500], lambda edge: edge <= amount))
    ] AS amount_bucket,
    (amount, feature_01, feature_02, feature_03, feature_04, feature_05) AS pattern
FROM typed
