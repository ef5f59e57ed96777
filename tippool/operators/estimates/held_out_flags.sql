-- The shifts that get a risk: those from 2026-03-23 on.
SELECT venue_id, shift_date, employee_name, clock_in, flagged
FROM {{distinct_shifts}}
WHERE shift_date >= DATE '2026-03-23'
