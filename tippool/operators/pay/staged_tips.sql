-- The takings with usable sales, each with its gratuity and pool.
SELECT
    *,
    round(gross_sales * 0.19::DOUBLE * 100) / 100 AS auto_gratuity_amount,
    round((gross_sales * 0.19::DOUBLE + cash_tips + credit_tips) * 100) / 100 AS total_tip_pool
FROM (
    SELECT
        venue_id, shift_date, gross_sales,
        if(isfinite(cash_tips), cash_tips, 0) AS cash_tips,
        if(isfinite(credit_tips), credit_tips, 0) AS credit_tips,
        loaded_at
    FROM daily_tips
    WHERE isfinite(gross_sales)
)
