-- Each week's tips per worked hour, one value per payout, in ascending order.
SELECT
    date_trunc('week', shift_date)::DATE AS week_start,
    list_sort(list(total_payout / hours_worked)) AS tips_per_hour
FROM {{daily_payouts}}
WHERE hours_worked > 0
GROUP BY ALL
