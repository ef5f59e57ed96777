-- The shifts that get suggested hours: all unclosed ones, and paid ones from 2026-03-23 on.
SELECT venue_id, shift_date, employee_name, clock_in, actual_hours
FROM {{distinct_shifts}}
WHERE if(actual_hours IS NULL, is_open, shift_date >= DATE '2026-03-23')
