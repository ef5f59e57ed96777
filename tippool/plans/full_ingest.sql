-- The control totals after ingesting 2026-03-28.
WITH load_dates AS (SELECT DATE '2026-03-28' AS shift_date)
SELECT * FROM {{control_totals}}
