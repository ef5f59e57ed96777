-- The audit log with stripped names.
SELECT * REPLACE (
    regexp_replace(employee_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS employee_name
)
FROM audit_log
