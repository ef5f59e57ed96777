-- The hours, people and shifts of each venue-day.
SELECT
    venue_id, shift_date,
    sum(hours_worked::DECIMAL(28, 6))::DOUBLE AS total_hours_all_staff,
    count(*) AS staff_count,
    sum(shift_count)::BIGINT AS shift_count
FROM {{employee_daily_hours}}
GROUP BY ALL
