-- When and how long the people with at least five paid shifts work.
SELECT
    venue_id, employee_name,
    sum(hour(clock_in)) / count(*) AS start_hour,
    (quantile_disc(hours_worked, 0.5) - quantile_disc(-hours_worked, 0.5)) / 2 AS median_hours,
    count(*) FILTER (isodow(shift_date) > 5) / count(*) AS weekend_share
FROM {{staged_shifts}}
GROUP BY ALL
HAVING count(*) >= 5
