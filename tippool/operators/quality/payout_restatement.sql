-- Pay before and after the source's venue-days replace the stored ones.
WITH replaced AS (
    SELECT * FROM {{replace_venue_days}}
), restated AS (
    WITH
        shifts AS (SELECT * FROM replaced WHERE table_name = 'shifts'),
        daily_tips AS (SELECT * FROM replaced WHERE table_name = 'daily_tips')
    SELECT * FROM {{paid_employee_days}}
)
SELECT
    venue_id, shift_date, employee_name,
    original.paid / 100 AS old_payout,
    restated.paid / 100 AS new_payout,
    (coalesce(restated.paid, 0) - coalesce(original.paid, 0)) / 100 AS adjustment
FROM {{paid_employee_days}} AS original
FULL JOIN restated USING (venue_id, shift_date, employee_name)
WHERE adjustment <> 0
