-- The roster with stripped names, and stripped roles in lower case.
SELECT
    venue_id,
    regexp_replace(employee_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS employee_name,
    lower(regexp_replace(role, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS role,
    is_active
FROM employees
