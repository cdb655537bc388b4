-- Every uploaded file with its derived names and its lines that aren't blank.
SELECT
    upload_id, object_key, modified_ts,
    trim(etag, '"') AS etag,
    's3_' || left(trim(etag, '"'), 12) AS batch_id,
    string_split(object_key, '/')[-1] AS source_file_name,
    's3://intake.example/' || object_key AS source_s3_uri,
    starts_with(object_key, 'landing/') AS in_landing,
    sha256(content) AS content_sha256,
    list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n'),
        lambda line: trim(line, ' ') <> ''
    ) AS lines
FROM landing_files
WHERE NOT ends_with(object_key, '/')
