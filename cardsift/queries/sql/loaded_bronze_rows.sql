-- What a load into an empty Bronze stores, apart from the time and date of loading.
SELECT
    r.* EXCLUDE (upload_id),
    source_file_name AS source_file, source_s3_uri, batch_id, 'bronze_' || batch_id AS run_id
FROM read_landing_csv r
JOIN offered_loads USING (upload_id)
