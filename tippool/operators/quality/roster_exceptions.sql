-- Paid people without an active roster entry.
WITH roster AS (SELECT * FROM {{named_employees}})
SELECT
    venue_id, employee_name,
    if(listed.venue_id IS NULL, 'unknown', 'inactive') AS status,
    count(*) AS paid_days,
    max(shift_date) AS last_paid_date,
    sum(paid) / 100 AS total_payout
FROM {{paid_employee_days}}
LEFT JOIN (SELECT DISTINCT venue_id, employee_name FROM roster) AS listed
    USING (venue_id, employee_name)
ANTI JOIN (SELECT * FROM roster WHERE coalesce(is_active, true)) USING (venue_id, employee_name)
GROUP BY ALL
