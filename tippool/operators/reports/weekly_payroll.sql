-- Each employee's weekly hours and tips, with a running total.
SELECT
    venue_id, employee_name, week_start,
    count(*) AS paid_days,
    sum(worked)::DOUBLE AS hours_worked,
    sum(gratuity) / 100 AS auto_gratuity_share,
    sum(cash) / 100 AS cash_share,
    sum(credit) / 100 AS credit_share,
    sum(paid) / 100 AS total_payout,
    sum(sum(paid)) OVER (PARTITION BY venue_id, employee_name ORDER BY week_start) / 100
        AS payout_to_date
FROM {{paid_employee_days}}
GROUP BY venue_id, employee_name, week_start
