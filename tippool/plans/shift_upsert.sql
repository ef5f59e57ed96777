-- The stored shifts merged with the source by venue, date, name and clock-in.
WITH winners AS (
    SELECT * EXCLUDE (source, export_id, row_no), employee_name AS person
    FROM {{extract_shifts}}
    QUALIFY row_number() OVER (
        PARTITION BY venue_id, shift_date, employee_name, clock_in
        ORDER BY export_id DESC, row_no DESC
    ) = 1
), stored AS (
    SELECT *, regexp_replace(employee_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS person
    FROM shifts
)
SELECT * EXCLUDE (person), 'kept' AS action
FROM stored ANTI JOIN winners USING (venue_id, shift_date, person, clock_in)
UNION ALL
SELECT * EXCLUDE (person), TIMESTAMP '2026-04-13 09:00:00', 'updated'
FROM winners SEMI JOIN stored USING (venue_id, shift_date, person, clock_in)
UNION ALL
SELECT * EXCLUDE (person), TIMESTAMP '2026-04-13 09:00:00', 'inserted'
FROM winners ANTI JOIN stored USING (venue_id, shift_date, person, clock_in)
