-- The week from 2026-03-23 for each venue with earlier pools: what came, and the earlier median.
WITH pools AS (
    SELECT * FROM {{daily_pool_cents}}
), medians AS (
    SELECT venue_id, median(pool_cents) / 100 AS baseline_pool
    FROM pools
    WHERE shift_date < DATE '2026-03-23'
    GROUP BY ALL
)
SELECT venue_id, shift_date, pool_cents / 100 AS actual_pool, baseline_pool
FROM (SELECT *, DATE '2026-03-23' + unnest(range(7))::INT AS shift_date FROM medians)
LEFT JOIN pools USING (venue_id, shift_date)
