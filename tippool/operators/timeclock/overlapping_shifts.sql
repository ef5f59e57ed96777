-- All pairs of one person's distinct paid shifts that share some time.
WITH spans AS (
    SELECT DISTINCT venue_id, employee_name, clock_in, clock_out
    FROM {{staged_shifts}}
    WHERE clock_out > clock_in
)
SELECT
    venue_id, employee_name,
    a.clock_in AS first_in, a.clock_out AS first_out,
    b.clock_in AS second_in, b.clock_out AS second_out,
    (epoch_us(least(a.clock_out, b.clock_out)) - epoch_us(b.clock_in)) / 1e6 AS overlap_seconds
FROM spans AS a
JOIN spans AS b USING (venue_id, employee_name)
WHERE (a.clock_in, a.clock_out) < (b.clock_in, b.clock_out) AND b.clock_in < a.clock_out
