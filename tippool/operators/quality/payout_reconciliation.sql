-- Pools that their day's payouts miss by more than two cents.
SELECT
    venue_id, shift_date, total_tip_pool,
    sum(round(total_payout * 100)::BIGINT) / 100 AS summed_payouts,
    abs(round(total_tip_pool * 100) - sum(round(total_payout * 100)::BIGINT)) / 100 AS payout_diff
FROM {{daily_tip_pool}}
JOIN (SELECT venue_id, shift_date, total_payout FROM {{daily_payouts}}) USING (venue_id, shift_date)
GROUP BY venue_id, shift_date, total_tip_pool
HAVING payout_diff > 0.025
