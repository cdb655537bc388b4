SELECT
    batch_id, source_file, r.transaction_id,
    count(*) AS pattern_count,
    count(*) > 1 AS repeated_anonymized_pattern_flag
FROM valid_rows r
JOIN valid_rows other USING (batch_id, source_file, pattern)
WHERE r.time - other.time BETWEEN 0 AND 300
GROUP BY ALL
