-- Each pool split by hours times the weight of the employee's role.
WITH weighed AS (
    SELECT
        venue_id, shift_date, employee_name, hours_worked,
        max(if(isfinite(w.weight) AND w.weight >= 0, w.weight, 1)) AS weight
    FROM {{employee_daily_hours}}
    LEFT JOIN {{named_employees}} AS entry USING (venue_id, employee_name)
    LEFT JOIN role_weights AS w ON w.role = coalesce(entry.role, 'server')
    GROUP BY ALL
), exact AS (
    SELECT *, round(hours_worked::DECIMAL(20, 6) * weight::DECIMAL(18, 9), 6) AS weighted
    FROM weighed
), shared AS (
    SELECT
        * EXCLUDE (weighted),
        weighted::DOUBLE AS weighted_hours,
        weighted::DOUBLE / nullif(sum(weighted) OVER (PARTITION BY venue_id, shift_date), 0)::DOUBLE
            AS weighted_share
    FROM exact
)
SELECT shared.*, total_tip_pool, round(weighted_share * total_tip_pool * 100) / 100 AS total_payout
FROM shared
JOIN {{daily_tip_pool}} USING (venue_id, shift_date)
