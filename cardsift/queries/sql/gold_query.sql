WITH objects AS (
    SELECT 'daily_summary' AS name FROM daily_summary
    UNION ALL BY NAME
    SELECT 'amount_bucket_summary' AS name, amount_range FROM amount_bucket_summary
    UNION ALL BY NAME
    SELECT 'risk_time_summary' AS name, review_priority, time_segment, time_window, amount_range
    FROM risk_time_summary
    UNION ALL BY NAME
    SELECT 'review_queue' AS name, review_priority, time_segment, time_window, amount_range
    FROM review_queue
), requests AS (
    SELECT
        request_id,
        lower(trim(gold_object, ' ')) AS name,
        coalesce(row_limit, if(name = 'review_queue', 100, 1000)) AS most,
        CASE WHEN (name IN (
                 'daily_summary', 'amount_bucket_summary', 'risk_time_summary', 'review_queue'
             )) IS NOT TRUE THEN 'REFUSED_OBJECT'
             WHEN most < 0 OR most > 1000 THEN 'REFUSED_LIMIT'
             ELSE 'OK' END AS outcome,
        list_transform(
            [review_priority, time_segment, time_window, amount_range],
            lambda value: nullif(lower(trim(replace(value, '_', ' '), ' ')), '')
        ) AS wanted
    FROM report_requests
), counted AS (
    SELECT
        request_id, outcome, most,
        count(o.name) FILTER ((
            wanted[1] <> lower(review_priority)
            OR if(wanted[2] = 'early morning', 'morning', wanted[2]) <> lower(time_segment)
            OR wanted[3] <> lower(time_window)
            OR wanted[4] <> lower(amount_range)
        ) IS NOT TRUE) AS matched
    FROM requests r
    LEFT JOIN objects o ON o.name = r.name
    GROUP BY request_id, outcome, most
)
SELECT
    request_id, outcome,
    CASE WHEN outcome = 'OK' THEN matched END AS matching_rows,
    CASE WHEN outcome = 'OK' THEN least(matched, most) END AS returned_rows
FROM counted
