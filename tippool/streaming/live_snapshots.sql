-- The rows of the live audit log, without their random ids and capture times.
SELECT
    venue_id, employee_name, shift_date, clock_in, clock_out, hours_at_snapshot,
    'mid_shift_clockout' AS event_type
FROM {{early_clockouts}}
