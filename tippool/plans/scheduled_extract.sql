-- Each venue's valid source rows of the day before 2026-04-06, and of the pinned 2026-03-28.
WITH runs(run_name, shift_date) AS (
    VALUES ('default', DATE '2026-04-05'), ('override', DATE '2026-03-28')
)
SELECT
    run_name, venue_id, table_name AS dataset, shift_date AS run_date,
    count(loaded_at) AS extracted_rows
FROM venues
CROSS JOIN runs
CROSS JOIN (VALUES ('shifts'), ('daily_tips')) datasets(table_name)
LEFT JOIN {{source_rows}} USING (venue_id, shift_date, table_name)
GROUP BY ALL
