-- The valid source rows in the form of the stored ones, with the batch time of a trial run.
SELECT * EXCLUDE (source, export_id, row_no), TIMESTAMP '2026-04-13 09:00:00' AS loaded_at
FROM (
    SELECT 'shifts' AS table_name, * FROM {{extract_shifts}}
    UNION ALL BY NAME
    SELECT 'daily_tips' AS table_name, * FROM {{extract_daily_tips}}
)
