-- People, hours and payouts per week by venue, by chain and overall, and in total.
SELECT
    CASE grouping(week_start, chain_name, venue_id)
        WHEN 0 THEN 'venue' WHEN 1 THEN 'chain' WHEN 3 THEN 'week' ELSE 'total'
    END AS level,
    week_start, chain_name, venue_id,
    count(DISTINCT (venue_id, employee_name)) AS employee_count,
    sum(worked)::DOUBLE AS hours_worked,
    sum(paid) / 100 AS total_payout,
    total_payout / nullif(hours_worked, 0) AS tips_per_hour
FROM {{paid_employee_days}}
LEFT JOIN venues USING (venue_id)
GROUP BY ROLLUP (week_start, chain_name, venue_id)
HAVING count(*) > 0
