-- Counts and sums per venue-day after ingesting load_dates, which the including statement defines.
WITH stored AS (
    SELECT * FROM {{raw_rows}} ANTI JOIN load_dates USING (shift_date)
    UNION ALL BY NAME
    SELECT * FROM {{source_rows}} SEMI JOIN load_dates USING (shift_date)
    UNION ALL BY NAME
    SELECT 'audit_log' AS table_name, * FROM audit_log
    UNION ALL BY NAME
    SELECT 'audit_log' AS table_name, *
    FROM {{source_snapshots}} SEMI JOIN load_dates USING (shift_date)
)
SELECT
    venue_id, shift_date,
    count(*) FILTER (table_name = 'shifts') AS shift_rows,
    count(*) FILTER (table_name = 'daily_tips') AS tips_rows,
    count(*) FILTER (table_name = 'audit_log') AS audit_rows,
    coalesce(sum(TRY_CAST(hours_worked::VARCHAR AS DECIMAL(28, 6))), 0)::DOUBLE AS supplied_hours,
    coalesce(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(28, 6))), 0)::DOUBLE AS gross_sales,
    coalesce(sum(TRY_CAST(hours_at_snapshot::VARCHAR AS DECIMAL(28, 6))), 0)::DOUBLE AS audit_hours
FROM stored
GROUP BY ALL
