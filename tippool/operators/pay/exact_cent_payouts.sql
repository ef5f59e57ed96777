-- Each pool split in whole cents by largest remainders.
WITH quotas AS (
    SELECT
        venue_id, shift_date, employee_name, hours_worked, pool_cents,
        abs(pool_cents)::HUGEINT * round(hours_worked * 1e6)::HUGEINT AS numerator,
        round(total_hours_all_staff * 1e6)::HUGEINT AS denominator
    FROM {{employee_daily_hours}}
    JOIN {{daily_staff_hours}} USING (venue_id, shift_date)
    JOIN {{daily_pool_cents}} USING (venue_id, shift_date)
    WHERE total_hours_all_staff > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER (same_day ORDER BY numerator % denominator DESC, employee_name)
            <= abs(pool_cents) - sum(numerator // denominator) OVER same_day AS extra_cent
    FROM quotas
    WINDOW same_day AS (PARTITION BY venue_id, shift_date)
)
SELECT
    venue_id, shift_date, employee_name, hours_worked, pool_cents,
    (sign(pool_cents) * (numerator // denominator + extra_cent::INT))::BIGINT AS payout_cents,
    extra_cent
FROM ranked
