SELECT * EXCLUDE (queue_row_count, result)
FROM gold_validation
