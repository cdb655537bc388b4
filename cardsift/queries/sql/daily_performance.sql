SELECT transaction_date, transaction_count, transaction_amount, historical_fraud_percentage
FROM daily_summary
QUALIFY row_number() OVER (ORDER BY transaction_date) <= 1000
