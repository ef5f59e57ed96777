-- Each employee's hours per venue and business date.
SELECT
    venue_id, shift_date, employee_name,
    sum(hours_worked::VARCHAR::DECIMAL(28, 6))::DOUBLE AS hours_worked,
    count(*) AS shift_count
FROM {{staged_shifts}}
GROUP BY ALL
