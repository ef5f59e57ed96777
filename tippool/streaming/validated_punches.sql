-- Each punch once, cleaned and with its first bad column.
SELECT
    *,
    CASE
        WHEN employee_name IS NULL OR employee_name = '' THEN 'employee_name'
        WHEN punch_type IS NULL OR punch_type NOT IN ('clock_in', 'clock_out') THEN 'punch_type'
    END AS bad_column
FROM (
    SELECT DISTINCT
        punch_id, venue_id,
        regexp_replace(employee_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS employee_name,
        shift_date,
        lower(regexp_replace(punch_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            AS punch_type,
        punched_at,
        coalesce(is_mid_shift_clockout, false) AS is_mid_shift_clockout,
        (epoch_us(sent_at) - epoch_us(punched_at)) / 1e6 AS delay_seconds
    FROM clock_punches
)
