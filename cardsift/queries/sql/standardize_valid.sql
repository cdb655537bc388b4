SELECT
    batch_id, source_file, transaction_id, time, COLUMNS('^feature_'), amount, class, fraud_label
FROM valid_rows
