-- One shift per clock-in, closed by the very next punch if that is a clock-out within a day.
WITH followed AS (
    SELECT
        *,
        lead(punched_at) OVER timeline AS next_at,
        lead(is_mid_shift_clockout) OVER timeline AS next_flag,
        lead(punch_type) OVER timeline = 'clock_out'
            AND next_at <= punched_at + INTERVAL 24 HOUR AS closed
    FROM {{validated_punches}}
    WHERE bad_column IS NULL
    WINDOW timeline AS (PARTITION BY venue_id, employee_name ORDER BY punched_at, punch_id)
), paired AS (
    SELECT
        punch_id, venue_id, coalesce(shift_date, punched_at::DATE) AS shift_date, employee_name,
        punched_at AS clock_in,
        if(closed, next_at, NULL) AS clock_out,
        if(closed, next_flag, false) AS is_mid_shift_clockout,
        coalesce(printf('%.2f', (epoch_us(clock_out) - epoch_us(clock_in)) / 1e6 / 3600)::DOUBLE, 0)
            AS hours_at_snapshot
    FROM followed
    WHERE punch_type = 'clock_in'
)
SELECT *, is_mid_shift_clockout OR hours_at_snapshot > 0 AND hours_at_snapshot < 8 AS is_early
FROM paired
