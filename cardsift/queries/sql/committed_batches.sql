-- Each batch that has committed rows, with the number that each Silver step leaves of them.
SELECT
    batch_id, source_file,
    sum(k.copy_count)::BIGINT AS bronze_rows,
    count(*) AS distinct_rows,
    count(v.time) AS silver_rows,
    coalesce(sum(v.amount), 0)::DECIMAL(28, 2) AS silver_amount
FROM kept_rows k
LEFT JOIN valid_rows v USING (batch_id, source_file, transaction_id)
GROUP BY ALL
