-- The control totals after ingesting 2026-03-22 to 2026-04-05.
WITH load_dates AS (SELECT DATE '2026-03-22' + unnest(range(15))::INT AS shift_date)
SELECT * FROM {{control_totals}}
