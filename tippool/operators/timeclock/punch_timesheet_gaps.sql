-- Employee-days up to a venue's last load with over a quarter hour more on the clock than is paid.
WITH punched AS (
    WITH shifts AS (SELECT *, NULL::DOUBLE AS hours_worked FROM {{punched_shifts}})
    SELECT * FROM {{employee_daily_hours}}
)
SELECT
    venue_id, shift_date, employee_name,
    punched.hours_worked AS punched_hours,
    coalesce(paid.hours_worked, 0) AS paid_hours,
    (punched_hours::DECIMAL(28, 6) - paid_hours::DECIMAL(28, 6))::DOUBLE AS unpaid_hours,
    if(loaded.venue_id IS NULL, 'day_skipped', 'underpaid') AS status
FROM punched
LEFT JOIN {{employee_daily_hours}} AS paid USING (venue_id, shift_date, employee_name)
LEFT JOIN (SELECT DISTINCT venue_id, shift_date FROM shifts) AS loaded USING (venue_id, shift_date)
JOIN (SELECT venue_id, max(shift_date) AS last_loaded FROM shifts GROUP BY ALL) USING (venue_id)
WHERE unpaid_hours > 0.25 AND shift_date <= last_loaded
