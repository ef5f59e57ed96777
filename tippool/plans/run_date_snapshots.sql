-- The rows that capturing 2026-03-28 adds to the audit log, without their random ids.
SELECT
    venue_id, employee_name, shift_date, snapshot_timestamp,
    clock_in, clock_out, hours_at_snapshot, event_type, loaded_at
FROM {{source_snapshots}}
WHERE shift_date = DATE '2026-03-28'
