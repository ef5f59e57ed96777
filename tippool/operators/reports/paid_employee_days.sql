-- One row per paid employee-day: its hours once, and its cents over all pools.
SELECT
    venue_id, shift_date, employee_name,
    date_trunc('week', shift_date)::DATE AS week_start,
    hours_worked::DECIMAL(28, 6) AS worked,
    sum(round(auto_gratuity_share * 100)::BIGINT) AS gratuity,
    sum(round(cash_share * 100)::BIGINT) AS cash,
    sum(round(credit_share * 100)::BIGINT) AS credit,
    sum(round(total_payout * 100)::BIGINT) AS paid
FROM {{daily_payouts}}
GROUP BY ALL
