WITH uploads AS (
    SELECT
        upload_id, f.object_key, batch_id, verdict,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS sent
    FROM upload_lines f
    JOIN landing_files USING (upload_id)
    JOIN check_file_schemas USING (upload_id)
    WHERE in_landing
), filled AS (
    SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY place) AS line_number
    FROM (
        SELECT * EXCLUDE (sent), unnest(sent) AS raw_line, generate_subscripts(sent, 1) AS place
        FROM uploads
        WHERE verdict = 'OK'
    )
    WHERE trim(raw_line, ' ') <> ''
), judged AS (
    SELECT
        *,
        ['time'] || list_transform(range(1, 29), lambda n: 'v' || n) || ['amount', 'class']
            AS names,
        list_filter(names, lambda name, n: cells[n] <> '' AND CASE
            WHEN name = 'class'
            THEN regexp_full_match(cells[n], '[+-]?[0-9]+')
                AND try_cast(cells[n] AS INT) IS NOT NULL
            ELSE regexp_full_match(cells[n], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND abs(try_cast(cells[n] AS DOUBLE))
                    < CASE name WHEN 'time' THEN 1e9 WHEN 'amount' THEN 1e16 ELSE 'inf'::DOUBLE END
        END IS NOT TRUE) AS bad
    FROM filled
    JOIN upload_cells USING (upload_id, line_number)
    WHERE line_number > 1
)
SELECT
    upload_id, place AS line_number, object_key, batch_id,
    CASE WHEN len(cells) < 31 THEN 'TOO_FEW_CELLS'
         WHEN len(cells) > 31 THEN 'TOO_MANY_CELLS'
         ELSE 'BAD_VALUE' END AS reason,
    array_to_string(bad, ',') AS bad_columns,
    raw_line
FROM judged
WHERE len(cells) <> 31 OR len(bad) > 0
UNION ALL
SELECT upload_id, 0, object_key, batch_id, verdict, NULL, NULL
FROM uploads
WHERE verdict <> 'OK'
