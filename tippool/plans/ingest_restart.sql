-- Stored rows by attempt, after a stopped ingest of 2026-03-28 and two complete ones.
SELECT table_name, venue_id, shift_date, attempt, count(*) AS row_count
FROM (
    SELECT
        table_name, venue_id, shift_date,
        CASE loaded_at
            WHEN TIMESTAMP '2026-04-13 09:00:00' THEN 1
            WHEN TIMESTAMP '2026-04-13 09:05:00' THEN 2
            WHEN TIMESTAMP '2026-04-13 09:10:00' THEN 3
            ELSE 0
        END AS attempt
    FROM {{raw_loads}}
    WHERE table_name = 'audit_log' OR shift_date <> DATE '2026-03-28'
    UNION ALL
    SELECT table_name, venue_id, shift_date, 3
    FROM {{source_rows}} WHERE shift_date = DATE '2026-03-28'
    UNION ALL
    SELECT 'audit_log', venue_id, shift_date, unnest([2, 3])
    FROM {{source_snapshots}} WHERE shift_date = DATE '2026-03-28'
)
GROUP BY ALL
