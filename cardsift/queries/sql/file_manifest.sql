SELECT
    upload_id, object_key,
    count(*) AS row_count,
    count(*) FILTER (class = 1) AS historical_fraud_rows,
    coalesce(sum(amount::VARCHAR::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS total_amount,
    min(TIMESTAMP '2026-08-01' + to_seconds(trunc(time)))::DATE AS first_date,
    max(TIMESTAMP '2026-08-01' + to_seconds(trunc(time)))::DATE AS last_date
FROM read_landing_csv
JOIN upload_lines USING (upload_id)
GROUP BY ALL
