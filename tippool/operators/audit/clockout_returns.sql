-- The next paid clock-in of the same business day after each early clock-out.
SELECT *, date_sub('minute', clock_out, returned_at) AS break_minutes
FROM (
    SELECT
        e.venue_id, e.shift_date, e.employee_name, e.clock_in, e.clock_out,
        min(s.clock_in) AS returned_at
    FROM {{early_clockouts}} AS e
    LEFT JOIN {{staged_shifts}} AS s
        ON s.venue_id = e.venue_id AND s.shift_date = e.shift_date
        AND s.employee_name = e.employee_name
        AND s.clock_in >= e.clock_out AND s.clock_in > e.clock_in
    WHERE e.clock_out IS NOT NULL
    GROUP BY ALL
)
