SELECT
    batch_id, source_file, transaction_id,
    transaction_timestamp, transaction_date, transaction_hour, time_of_day, time_band
FROM valid_rows
