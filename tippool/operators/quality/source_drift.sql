-- Shifts whose number of copies differs between table and source, on days that both have.
WITH stored AS (
    SELECT
        venue_id, shift_date, employee_name, clock_in, clock_out,
        if(isfinite(hours_worked), hours_worked, NULL) AS hours_worked,
        coalesce(is_mid_shift_clockout, false) AS is_mid_shift_clockout
    FROM {{named_shifts}}
), exported AS (
    SELECT * EXCLUDE (source, export_id, row_no) FROM {{extract_shifts}}
)
SELECT
    * EXCLUDE (side),
    count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (side = 'source') AS source_rows
FROM (
    SELECT *, 'stored' AS side FROM stored SEMI JOIN exported USING (venue_id, shift_date)
    UNION ALL
    SELECT *, 'source' FROM exported SEMI JOIN stored USING (venue_id, shift_date)
)
GROUP BY ALL
HAVING stored_rows <> source_rows
