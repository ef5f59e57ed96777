-- Each person's total payout at five gratuity rates.
WITH rated AS (
    SELECT *, unnest([15, 18, 19, 20, 22]) AS rate_pct FROM {{daily_payouts}}
), pooled AS (
    SELECT *, round((gross_sales * (rate_pct / 100) + cash_tips + credit_tips) * 100) / 100 AS pool
    FROM rated
), totals AS (
    SELECT
        venue_id, employee_name, rate_pct,
        sum(round(hours_share_pct * pool * 100)::BIGINT) AS at_rate
    FROM pooled
    GROUP BY ALL
)
SELECT
    venue_id, employee_name, other.rate_pct,
    other.at_rate / 100 AS total_payout,
    (other.at_rate - usual.at_rate) / 100 AS payout_change
FROM totals AS other
JOIN totals AS usual USING (venue_id, employee_name)
WHERE usual.rate_pct = 19
