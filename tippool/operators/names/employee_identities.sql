-- Each name with all the names that a chain of variants reaches.
WITH RECURSIVE names AS MATERIALIZED (
    SELECT
        venue_id, employee_name,
        sum(shift_count) AS uses, sum(hours_worked::DECIMAL(28, 6)) AS worked
    FROM {{employee_daily_hours}}
    WHERE employee_name <> ''
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT venue_id, unnest([name_a, name_b]) AS reached, unnest([name_b, name_a]) AS beyond
    FROM {{name_variants}}
), reach AS (
    SELECT venue_id, employee_name, employee_name AS reached FROM names
    UNION
    SELECT venue_id, employee_name, beyond FROM reach JOIN links USING (venue_id, reached)
)
SELECT
    reach.venue_id, reach.employee_name,
    first(reached ORDER BY uses DESC, reached) AS canonical_name,
    count(*) AS name_count,
    sum(worked)::DOUBLE AS person_hours
FROM reach
JOIN names ON names.venue_id = reach.venue_id AND names.employee_name = reached
GROUP BY ALL
