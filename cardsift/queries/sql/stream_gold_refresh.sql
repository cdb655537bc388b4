-- However the rows were delivered, Gold ends up as if it had been built in one go.
SELECT *
FROM daily_summary
