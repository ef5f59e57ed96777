-- The records of all roster files.
SELECT
    file_id, row_no, venue_id,
    max(nullif(cell, '')) FILTER (header = 'employee_name') AS employee_name,
    max(if(cell = '', 'server', cell)) FILTER (header = 'role') AS role,
    max(CASE
        WHEN lower(cell) IN ('', 'true', 't', 'yes', 'y', 'on', '1') THEN true
        WHEN lower(cell) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
    END) FILTER (header = 'is_active') AS is_active,
    CASE
        WHEN employee_name IS NULL THEN 'employee_name'
        WHEN is_active IS NULL THEN 'is_active'
    END AS bad_column
FROM {{csv_cells}}
WHERE file_name = 'employees.csv'
GROUP BY file_id, row_no, venue_id
