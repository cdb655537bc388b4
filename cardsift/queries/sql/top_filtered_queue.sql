SELECT
    filter_id,
    (row_number() OVER (PARTITION BY filter_id ORDER BY place))::INT AS queue_position,
    * EXCLUDE (filter_id, transaction_date, place, row_limit)
FROM selected_rows
QUALIFY queue_position <= coalesce(row_limit, 100)
