SELECT * EXCLUDE (place, row_limit)
FROM selected_rows
