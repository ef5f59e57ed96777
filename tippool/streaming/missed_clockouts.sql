-- Clock-ins whose sixteen hours have passed without a clock-out.
WITH punches AS (
    SELECT *, punched_at + INTERVAL 16 HOUR AS due_at
    FROM {{validated_punches}}
    WHERE bad_column IS NULL
)
SELECT punch_id, venue_id, employee_name, punched_at AS clock_in, due_at
FROM punches AS came
WHERE punch_type = 'clock_in'
    AND due_at < (SELECT max(punched_at) FROM punches)
    AND NOT EXISTS (
        SELECT 1 FROM punches AS went
        WHERE went.punch_type = 'clock_out'
            AND went.venue_id = came.venue_id AND went.employee_name = came.employee_name
            AND went.punched_at BETWEEN came.punched_at AND came.due_at
    )
