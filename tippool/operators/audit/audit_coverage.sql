-- Early clock-outs against their latest snapshots.
SELECT
    venue_id, shift_date, employee_name, clock_in, shift_hours,
    hours_at_snapshot AS logged_hours,
    CASE
        WHEN logged_hours IS NULL THEN 'missing'
        WHEN shift_hours IS NULL THEN 'orphan'
        WHEN round(shift_hours, 6) = round(logged_hours, 6) THEN 'matched'
        ELSE 'changed'
    END AS status
FROM (
    SELECT venue_id, shift_date, employee_name, clock_in, max(hours_at_snapshot) AS shift_hours
    FROM {{early_clockouts}}
    GROUP BY ALL
)
FULL JOIN {{latest_audit_snapshots}} USING (venue_id, shift_date, employee_name, clock_in)
