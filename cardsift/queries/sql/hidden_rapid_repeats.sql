SELECT
    batch_id, source_file, transaction_id, amount,
    lag(transaction_id) OVER same_amount AS partner_transaction_id,
    time - lag(time) OVER same_amount AS gap_seconds
FROM valid_rows
JOIN rapid_repeat USING (batch_id, source_file, transaction_id)
WINDOW same_amount AS (PARTITION BY batch_id, source_file, amount ORDER BY time, transaction_id)
QUALIFY gap_seconds <= 10 AND NOT rapid_repeat_flag
