SELECT
    batch_id, source_file, transaction_id, time, amount, class,
    has_nulls, is_valid_amount, is_valid_class,
    'INVALID' AS validation_status,
    concat_ws(
        '; ',
        if(has_nulls, 'NULL_VALUE_PRESENT', NULL),
        if(is_valid_amount, NULL, 'NEGATIVE_AMOUNT'),
        if(is_valid_class, NULL, 'INVALID_CLASS_VALUE')
    ) AS validation_reason
FROM kept_rows
WHERE has_nulls OR NOT is_valid_amount OR NOT is_valid_class
