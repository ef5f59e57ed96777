-- Each pool beside the form in which the gratuity is rounded first.
SELECT
    venue_id, shift_date,
    printf('%.2f', gross_sales * 0.19::DOUBLE)::DOUBLE AS extract_gratuity,
    printf('%.2f', extract_gratuity + cash_tips + credit_tips)::DOUBLE AS extract_pool,
    total_tip_pool,
    round((extract_pool - total_tip_pool) * 100)::BIGINT AS gap_cents
FROM {{daily_tip_pool}}
