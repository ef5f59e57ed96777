-- The valid shifts of the current exports.
SELECT
    source, export_id, row_no, venue_id, shift_date, employee_name,
    clock_in, clock_out, hours_worked, is_mid_shift_clockout
FROM {{current_records}}
WHERE dataset = 'shifts' AND bad_column IS NULL
