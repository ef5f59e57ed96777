-- The failures of each of the fifteen checks.
WITH nulls AS (
    SELECT 'staged_shifts' AS model, * FROM (
        SELECT count(*) - count(COLUMNS(['shift_date', 'employee_name', 'clock_in'])) AS '\0'
        FROM {{staged_shifts}}
    ) UNPIVOT (failures FOR column_name IN (*))
    UNION ALL
    SELECT 'daily_tip_pool', * FROM (
        SELECT count(*) - count(COLUMNS(['shift_date', 'gross_sales'])) AS '\0'
        FROM {{daily_tip_pool}}
    ) UNPIVOT (failures FOR column_name IN (*))
    UNION ALL
    SELECT 'staged_audit_log', 'audit_id', count(*) - count(audit_id) FROM {{staged_audit_log}}
    UNION ALL
    SELECT 'daily_payouts', * FROM (
        SELECT count(*) - count(COLUMNS(
            ['shift_date', 'employee_name', 'hours_worked', 'hours_share_pct', 'total_payout']
        )) AS '\0'
        FROM {{daily_payouts}}
    ) UNPIVOT (failures FOR column_name IN (*))
), grains (model, column_name) AS (
    VALUES
        ('daily_tip_pool', 'venue_id,shift_date'),
        ('staged_audit_log', 'audit_id'),
        ('daily_payouts', 'venue_id,shift_date,employee_name')
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, 'not_null' AS rule, column_name, failures FROM nulls
    UNION ALL
    SELECT model, 'unique', column_name, count(row_count)
    FROM grains LEFT JOIN {{duplicate_keys}} USING (model)
    GROUP BY ALL
    UNION ALL
    SELECT 'daily_payouts', 'reconciles', 'total_payout', count(*) FROM {{payout_reconciliation}}
)
