-- Each venue-day's pools added up in cents.
SELECT venue_id, shift_date, sum(round(total_tip_pool * 100)::BIGINT)::BIGINT AS pool_cents
FROM {{daily_tip_pool}}
GROUP BY ALL
