-- Shifts with the hours that count for pay.
SELECT * FROM (
    SELECT * REPLACE (
        CASE
            WHEN isfinite(hours_worked) THEN hours_worked
            WHEN clock_out IS NULL THEN 0
            ELSE round(date_sub('minute', clock_in, clock_out) / 60, 2)
        END AS hours_worked,
        coalesce(is_mid_shift_clockout, false) AS is_mid_shift_clockout
    )
    FROM {{named_shifts}}
)
WHERE hours_worked > 0
