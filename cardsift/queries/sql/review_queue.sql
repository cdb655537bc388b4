SELECT * EXCLUDE (place, transaction_date, class)
FROM ordered_queue
