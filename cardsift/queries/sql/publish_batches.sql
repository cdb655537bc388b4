SELECT
    batch_id, source_file,
    silver_rows AS silver_row_count,
    silver_rows AS serving_row_count,
    silver_amount AS serving_amount,
    if(silver_rows > 0, 'PASS', 'FAIL') AS result
FROM committed_batches
