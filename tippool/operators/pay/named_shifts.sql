-- Raw shifts with Unicode white space removed from both ends of the name.
SELECT * REPLACE (
    regexp_replace(employee_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS employee_name
)
FROM shifts
