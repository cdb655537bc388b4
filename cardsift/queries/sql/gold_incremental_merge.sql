WITH actions AS (
    SELECT
        transaction_date,
        CASE WHEN bool_and(is_old) THEN 'UNCHANGED'
             WHEN bool_or(is_old) THEN 'UPDATED'
             ELSE 'INSERTED' END AS merge_action
    FROM (
        SELECT
            transaction_date,
            min(load_ts) OVER (PARTITION BY batch_id, source_file)
                < TIMESTAMPTZ '2026-09-01 00:00:00+00' AS is_old
        FROM valid_rows
    )
    GROUP BY ALL
)
SELECT *
FROM daily_summary
JOIN actions USING (transaction_date)
