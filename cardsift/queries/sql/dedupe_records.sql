SELECT
    batch_id, source_file, transaction_id,
    load_ts, run_id, source_s3_uri, ingestion_date, copy_count
FROM kept_rows
