-- Every line of every upload, split into unquoted, trimmed cells. Line 1 is the header.
SELECT
    upload_id, line_number,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: trim(
            CASE WHEN regexp_full_match(cell, '".*"') THEN replace(cell[2:-2], '""', '"')
                 ELSE cell END,
            ' '
        )
    ) AS cells
FROM (
    SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM upload_lines
)
