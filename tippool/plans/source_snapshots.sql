-- The snapshots that a trial run takes of the source, on all dates and without their random ids.
WITH shifts AS (SELECT * FROM {{extract_shifts}})
SELECT
    * EXCLUDE (reason),
    'mid_shift_clockout' AS event_type,
    TIMESTAMP '2026-04-13 09:00:00' AS snapshot_timestamp,
    snapshot_timestamp AS loaded_at
FROM {{early_clockouts}}
