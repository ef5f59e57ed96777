-- The latest snapshot of each logged shift.
SELECT
    venue_id, shift_date, employee_name, clock_in,
    audit_id, snapshot_timestamp, clock_out, hours_at_snapshot,
    count(DISTINCT audit_id) OVER shift AS captures,
    min(snapshot_timestamp) OVER shift AS first_captured_at,
    count(DISTINCT hours_at_snapshot) OVER shift > 1 AS hours_changed
FROM {{staged_audit_log}}
WINDOW shift AS (PARTITION BY venue_id, shift_date, employee_name, clock_in)
QUALIFY row_number() OVER (shift ORDER BY snapshot_timestamp DESC, audit_id DESC) = 1
