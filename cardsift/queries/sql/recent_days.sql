SELECT
    transaction_date,
    (row_number() OVER (ORDER BY transaction_date DESC))::INT AS report_position,
    transaction_count, transaction_amount, average_transaction_amount
FROM daily_summary
QUALIFY report_position <= 10
