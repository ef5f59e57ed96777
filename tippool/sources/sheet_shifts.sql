-- The records of all fetches of the shifts tab.
WITH cells AS (SELECT * FROM {{sheet_cells}} WHERE tab_name = 'Shifts')
SELECT
    fetch_id, row_no, venue_id,
    max(moment::DATE) FILTER (header = 'shift_date' AND shape = '9-9-9') AS shift_date,
    max(stripped) FILTER (header = 'employee_name') AS employee_name,
    max(moment) FILTER (header = 'clock_in' AND is_time) AS clock_in,
    max(moment) FILTER (header = 'clock_out' AND is_time) AS clock_out,
    max(amount) FILTER (header = 'hours_worked') AS hours_worked,
    count(*) FILTER (flag AND header = 'is_mid_shift_clockout') > 0 AS is_mid_shift_clockout,
    CASE
        WHEN shift_date IS NULL THEN 'shift_date'
        WHEN employee_name IS NULL THEN 'employee_name'
        WHEN clock_in IS NULL THEN 'clock_in'
        WHEN clock_out IS NULL AND bool_or(header = 'clock_out' AND cell <> '') THEN 'clock_out'
        WHEN hours_worked IS NULL
            AND bool_or(header = 'hours_worked' AND cell <> '' AND lower(stripped) <> 'nan')
            THEN 'hours_worked'
    END AS bad_column
FROM (
    SELECT *, shape IN ('9-9-9 9:9:9', '9-9-9 9:9', '9/9/9 9:9') AS is_time FROM {{cell_readings}}
)
GROUP BY fetch_id, row_no, venue_id
