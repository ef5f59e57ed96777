-- Shifts that are flagged, or closed with fewer than eight hours.
SELECT * FROM (
    SELECT
        venue_id, shift_date, employee_name, clock_in, clock_out,
        CASE
            WHEN isfinite(hours_worked) THEN hours_worked
            WHEN clock_out IS NULL THEN 0
            ELSE printf('%.2f', (epoch_us(clock_out) - epoch_us(clock_in)) / 1e6 / 3600)::DOUBLE
        END AS hours_at_snapshot,
        CASE
            WHEN is_mid_shift_clockout THEN 'flagged'
            WHEN clock_out IS NOT NULL AND hours_at_snapshot > 0 AND hours_at_snapshot < 8
                THEN 'short'
        END AS reason
    FROM {{named_shifts}}
)
WHERE reason IS NOT NULL
