SELECT * EXCLUDE (is_committed)
FROM bronze_rows
WHERE is_committed
