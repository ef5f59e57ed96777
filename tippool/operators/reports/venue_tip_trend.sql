-- Tips per hour of each paid venue-day, of its trailing week and of the day a week before.
WITH paid_days AS (
    SELECT venue_id, shift_date, pool_cents, total_hours_all_staff AS worked
    FROM {{daily_pool_cents}}
    JOIN {{daily_staff_hours}} USING (venue_id, shift_date)
)
SELECT
    venue_id, this.shift_date,
    this.pool_cents / 100 AS total_tip_pool,
    this.worked AS total_hours_all_staff,
    this.pool_cents / 100 / nullif(this.worked, 0) AS tips_per_hour,
    sum(past.pool_cents) FILTER (past.shift_date > this.shift_date - 7) / 100 / nullif(
        sum(past.worked::DECIMAL(28, 6)) FILTER (past.shift_date > this.shift_date - 7), 0
    )::DOUBLE AS trailing_tips_per_hour,
    max(past.pool_cents / 100 / nullif(past.worked, 0))
        FILTER (past.shift_date = this.shift_date - 7) AS week_ago_tips_per_hour
FROM paid_days AS this
JOIN paid_days AS past USING (venue_id)
WHERE past.shift_date BETWEEN this.shift_date - 7 AND this.shift_date
GROUP BY ALL
