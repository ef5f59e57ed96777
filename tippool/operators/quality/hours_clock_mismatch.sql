-- Shifts whose typed hours are more than a quarter hour from their clock times.
SELECT * FROM (
    SELECT
        venue_id, shift_date, employee_name, clock_in, clock_out, hours_worked,
        round(date_sub('minute', clock_in, clock_out) / 60, 2) AS clock_hours,
        (TRY_CAST(hours_worked::VARCHAR AS DECIMAL(28, 6)) - clock_hours::DECIMAL(28, 6))::DOUBLE
            AS gap_hours
    FROM {{named_shifts}}
    WHERE isfinite(hours_worked)
)
WHERE abs(gap_hours) > 0.25
