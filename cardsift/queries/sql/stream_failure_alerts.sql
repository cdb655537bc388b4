SELECT
    run_id, source_file_name, batch_id,
    (SELECT left(error_message, 4000) FROM load_events e
     WHERE e.run_id = r.run_id AND e.status = 'FAILED'
     ORDER BY event_id DESC LIMIT 1) AS error_message,
    routed_s3_uri AS rejected_s3_uri
FROM route_finished_runs r
WHERE outcome = 'FAILED'
