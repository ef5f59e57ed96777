-- Rows and totals of the five views after ingesting 2026-03-28, and of the payouts before it.
WITH loaded AS (SELECT * FROM {{load_raw_tables}}),
snapshots AS (SELECT * FROM audit_log UNION ALL BY NAME SELECT * FROM {{run_date_snapshots}}),
viewed AS (
    WITH
        shifts AS (SELECT * FROM loaded WHERE table_name = 'shifts'),
        daily_tips AS (SELECT * FROM loaded WHERE table_name = 'daily_tips')
    SELECT 'stg_shifts' AS model, venue_id, shift_date, hours_worked AS measure
    FROM {{staged_shifts}}
    UNION ALL
    SELECT unnest(['stg_daily_tips', 'int_daily_tip_pool']), venue_id, shift_date, total_tip_pool
    FROM {{staged_tips}}
    UNION ALL
    SELECT 'int_employee_daily_hours', venue_id, shift_date, hours_worked
    FROM {{employee_daily_hours}}
    UNION ALL
    SELECT 'stg_audit_log', venue_id, shift_date, hours_at_snapshot FROM snapshots
)
SELECT
    model, venue_id, shift_date, count(*) AS row_count,
    coalesce(sum(TRY_CAST(measure::VARCHAR AS DECIMAL(28, 6))), 0)::DOUBLE AS total
FROM (
    SELECT * FROM viewed
    UNION ALL
    SELECT 'fct_daily_employee_payouts', venue_id, shift_date, total_payout FROM {{daily_payouts}}
)
GROUP BY ALL
