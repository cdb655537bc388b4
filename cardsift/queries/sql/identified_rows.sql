-- Bronze rows with unusable values made null, and their identity. In the hashed JSON, magnitudes
-- below 0.001 or from 1e7 up are written like 5.12E-4 and 1.0E7.
WITH usable AS (
    SELECT
        batch_id, source_file, load_ts, run_id, source_s3_uri, ingestion_date, is_committed, class,
        CASE WHEN abs(time) < 1e9 THEN time END AS time,
        CASE WHEN isfinite(COLUMNS('^v\d+$')) THEN COLUMNS('^v\d+$') END,
        CASE WHEN abs(amount) < 1e16 THEN amount END AS amount
    FROM bronze_rows
), written AS (
    SELECT
        *,
        list_transform(
            [time] || list_value(*COLUMNS('^v\d+$')) || [amount],
            lambda x: CASE
                WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
                ELSE regexp_replace(
                    regexp_replace(
                        trim(regexp_replace(x::VARCHAR, 'e.*|[-.]', '', 'g'), '0'), '^(.)$', '\10'
                    ),
                    '^(.)', if(x < 0, '-\1.', '\1.')
                ) || 'E' || CASE
                    WHEN x::VARCHAR LIKE '%e%' THEN split_part(x::VARCHAR, 'e', 2)::INT
                    WHEN abs(x) < 1 THEN -4
                    ELSE length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 END
                END
        ) || [class::VARCHAR] AS texts,
        ['Time'] || list_transform(range(1, 29), lambda n: 'V' || n) || ['Amount', 'Class'] AS keys,
        list_transform(keys, lambda key, place: '"' || key || '":' || texts[place]) AS fields
    FROM usable
)
SELECT
    * EXCLUDE (keys, fields),
    list_count(fields) < 31 AS has_nulls,
    sha256('{' || coalesce(list_aggregate(fields, 'string_agg', ','), '') || '}') AS record_hash,
    'txn_' || record_hash AS transaction_id
FROM written
