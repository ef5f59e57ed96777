-- Each pool split among the day's staff by hours.
SELECT
    venue_id, shift_date, employee_name, hours_worked, person.shift_count, total_hours_all_staff,
    hours_worked / nullif(total_hours_all_staff, 0) AS hours_share_pct,
    gross_sales, auto_gratuity_amount, cash_tips, credit_tips, total_tip_pool,
    round(hours_share_pct * auto_gratuity_amount * 100) / 100 AS auto_gratuity_share,
    round(hours_share_pct * cash_tips * 100) / 100 AS cash_share,
    round(hours_share_pct * credit_tips * 100) / 100 AS credit_share,
    round(hours_share_pct * total_tip_pool * 100) / 100 AS total_payout
FROM {{employee_daily_hours}} AS person
JOIN {{daily_staff_hours}} USING (venue_id, shift_date)
JOIN {{daily_tip_pool}} USING (venue_id, shift_date)
