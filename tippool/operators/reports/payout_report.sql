-- All payouts, numbered in reading order.
SELECT
    row_number() OVER (
        ORDER BY
            venue_id, shift_date, employee_name, total_payout NULLS FIRST,
            auto_gratuity_share NULLS FIRST, cash_share NULLS FIRST, credit_share NULLS FIRST
    ) AS line_no,
    venue_id, shift_date, employee_name, hours_worked, hours_share_pct,
    auto_gratuity_share, cash_share, credit_share, total_payout
FROM {{daily_payouts}}
