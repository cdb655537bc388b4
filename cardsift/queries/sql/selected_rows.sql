-- Every selection tried against every queue row.
SELECT
    filter_id,
    review_transaction_id, transaction_time, transaction_amount, amount_range, time_segment,
    time_window, rapid_repeat_indicator::INT AS rapid_repeat_indicator, amount_deviation_score,
    amount_percentile_rank, review_priority, transaction_date, place, row_limit
FROM queue_filters
CROSS JOIN ordered_queue
WHERE (coalesce(len(priorities), 0) = 0 OR list_contains(priorities, review_priority))
  AND (coalesce(len(time_segments), 0) = 0 OR list_contains(time_segments, time_segment))
  AND (coalesce(len(time_windows), 0) = 0 OR list_contains(time_windows, time_window))
  AND (coalesce(len(amount_ranges), 0) = 0 OR list_contains(amount_ranges, amount_range))
  AND (transaction_date < date_from OR transaction_date > date_to) IS NOT TRUE
  AND (transaction_amount < min_amount OR transaction_amount > max_amount) IS NOT TRUE
  AND contains(review_transaction_id, lower(trim(coalesce(search_text, ''), ' ')))
