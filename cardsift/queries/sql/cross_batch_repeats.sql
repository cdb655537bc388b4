SELECT
    r.batch_id, r.source_file, r.transaction_id, r.amount,
    min(r.time - other.time) AS seconds_since_match
FROM valid_rows r
JOIN repeated_pattern USING (batch_id, source_file, transaction_id)
JOIN valid_rows other USING (pattern)
WHERE NOT repeated_anonymized_pattern_flag
  AND (other.batch_id <> r.batch_id OR other.source_file <> r.source_file)
  AND other.transaction_id <> r.transaction_id
  AND r.time - other.time BETWEEN 0 AND 300
GROUP BY ALL
