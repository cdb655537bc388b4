-- The rows of the files that pass the gate, in the shape of committed Bronze rows.
SELECT
    r.* EXCLUDE (upload_id), g.batch_id, g.source_file_name AS source_file, g.run_id, source_s3_uri,
    modified_ts AS load_ts, modified_ts::DATE AS ingestion_date, true AS is_committed
FROM read_landing_csv r
JOIN landing_file_gate g USING (upload_id)
JOIN upload_lines USING (upload_id)
WHERE outcome = 'ACCEPTED'
