-- The records of all shift files.
WITH cells AS (SELECT * FROM {{csv_cells}} WHERE file_name = 'shifts.csv')
SELECT
    file_id, row_no, venue_id,
    max(moment::DATE) FILTER (header = 'shift_date' AND shape NOT LIKE '%:%') AS shift_date,
    max(nullif(stripped, '')) FILTER (header = 'employee_name') AS employee_name,
    max(moment) FILTER (header = 'clock_in' AND shape LIKE '%:%') AS clock_in,
    max(moment) FILTER (header = 'clock_out' AND shape LIKE '%:%') AS clock_out,
    max(amount) FILTER (header = 'hours_worked') AS hours_worked,
    bool_or(flag AND header = 'is_mid_shift_clockout') AS is_mid_shift_clockout,
    CASE
        WHEN shift_date IS NULL THEN 'shift_date'
        WHEN employee_name IS NULL THEN 'employee_name'
        WHEN clock_in IS NULL THEN 'clock_in'
        WHEN hours_worked IS NULL
            AND bool_or(header = 'hours_worked' AND lower(stripped) NOT IN ('', 'nan'))
            THEN 'hours_worked'
    END AS bad_column
FROM {{cell_readings}}
GROUP BY file_id, row_no, venue_id
