SELECT filter_id, 1 AS version, count(place) AS row_count
FROM queue_filters
LEFT JOIN selected_rows USING (filter_id)
GROUP BY filter_id
