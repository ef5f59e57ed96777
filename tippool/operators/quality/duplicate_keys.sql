-- Keys that occur more than once in each model.
SELECT model, venue_id, shift_date, employee_name, clock_in, audit_id, count(*) AS row_count
FROM (
    SELECT 'staged_shifts' AS model, venue_id, shift_date, employee_name, clock_in
    FROM {{staged_shifts}}
    UNION ALL BY NAME
    SELECT 'daily_tip_pool' AS model, venue_id, shift_date FROM {{daily_tip_pool}}
    UNION ALL BY NAME
    SELECT 'staged_audit_log' AS model, audit_id FROM {{staged_audit_log}}
    UNION ALL BY NAME
    SELECT 'daily_payouts' AS model, venue_id, shift_date, employee_name FROM {{daily_payouts}}
)
GROUP BY ALL
HAVING row_count > 1
