-- Venue-days with a pool or with worked hours, but not both.
SELECT
    venue_id, shift_date, 'no_staff' AS problem,
    pool_cents / 100 AS unpaid_pool, 0::DOUBLE AS unpaid_hours, 0::BIGINT AS staff_count
FROM {{daily_pool_cents}}
ANTI JOIN {{daily_staff_hours}} USING (venue_id, shift_date)
UNION ALL
SELECT venue_id, shift_date, 'no_pool', NULL, total_hours_all_staff, staff_count
FROM {{daily_staff_hours}}
ANTI JOIN {{daily_pool_cents}} USING (venue_id, shift_date)
