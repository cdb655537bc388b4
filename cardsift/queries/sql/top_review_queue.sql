SELECT place::INT AS queue_position, * EXCLUDE (place, transaction_date, class)
FROM ordered_queue
WHERE place <= 100
