-- The stored roster merged with the latest roster files by venue and name.
WITH latest AS (
    SELECT first(file_id ORDER BY received_at DESC, file_id DESC) AS file_id
    FROM csv_files
    WHERE file_name = 'employees.csv'
    GROUP BY venue_id, folder
), winners AS (
    SELECT
        venue_id,
        regexp_replace(employee_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS person,
        role, is_active
    FROM {{csv_roster}} SEMI JOIN latest USING (file_id)
    WHERE bad_column IS NULL
    QUALIFY row_number() OVER (PARTITION BY venue_id, person ORDER BY file_id DESC, row_no DESC) = 1
), stored AS (
    SELECT *, regexp_replace(employee_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS person
    FROM employees
)
SELECT * EXCLUDE (person), 'kept' AS action FROM stored ANTI JOIN winners USING (venue_id, person)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN stored USING (venue_id, person)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (venue_id, person)
