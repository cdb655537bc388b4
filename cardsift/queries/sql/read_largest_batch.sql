SELECT *
FROM silver_transform
SEMI JOIN (
    SELECT batch_id, source_file
    FROM committed_batches
    ORDER BY silver_rows DESC, batch_id, source_file
    LIMIT 1
) USING (batch_id, source_file)
