-- Each distinct shift with its paid hours, and whether any of its rows is flagged or open.
SELECT
    venue_id, shift_date, employee_name, clock_in,
    max(paid.hours_worked) AS actual_hours,
    bool_or(raw.is_mid_shift_clockout IS TRUE) AS flagged,
    bool_or(raw.clock_out IS NULL AND isfinite(raw.hours_worked) IS NOT TRUE) AS is_open
FROM {{named_shifts}} AS raw
LEFT JOIN {{staged_shifts}} AS paid USING (venue_id, shift_date, employee_name, clock_in)
GROUP BY ALL
