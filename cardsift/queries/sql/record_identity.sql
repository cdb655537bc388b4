SELECT batch_id, source_file, record_hash, transaction_id
FROM identified_rows
