SELECT
    feature_name, fraud_label,
    count(*) AS row_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS standard_deviation,
    min(value) AS minimum_value,
    max(value) AS maximum_value
FROM standardize_valid
UNPIVOT (value FOR feature_name IN (COLUMNS('^feature_')))
GROUP BY ALL
