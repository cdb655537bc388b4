WITH headers AS (
    SELECT
        f.upload_id,
        len(f.lines) AS line_count,
        coalesce(h.cells, []) AS names,
        list_transform(names, lambda name: lower(name)) AS folded,
        ['Time'] || list_transform(range(1, 29), lambda n: 'V' || n) || ['Amount', 'Class']
            AS wanted,
        list_transform(wanted, lambda name: lower(name)) AS wanted_folded
    FROM upload_lines f
    LEFT JOIN upload_cells h ON h.upload_id = f.upload_id AND h.line_number = 1
)
SELECT
    upload_id,
    array_to_string(list_filter(wanted, lambda name: NOT list_contains(folded, lower(name))), ',')
        AS missing_columns,
    array_to_string(
        list_filter(names, lambda name: NOT list_contains(wanted_folded, lower(name))), ','
    ) AS unexpected_columns,
    greatest(line_count - 1, 0) AS data_line_count,
    CASE WHEN line_count = 0 THEN 'EMPTY'
         WHEN folded <> wanted_folded THEN 'BAD_HEADER'
         WHEN line_count = 1 THEN 'NO_ROWS'
         ELSE 'OK' END AS verdict
FROM headers
