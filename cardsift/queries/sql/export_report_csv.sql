SELECT
    1::BIGINT AS line_number,
    '"Transaction Date","Transaction Count","Transaction Amount","Historical Fraud Percentage"'
        AS line_text
UNION ALL
SELECT
    1 + row_number() OVER (ORDER BY transaction_date),
    '"' || concat_ws(
        '","', transaction_date, transaction_count, transaction_amount, historical_fraud_percentage
    ) || '"'
FROM daily_performance
