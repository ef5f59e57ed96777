-- All payouts, marking the venue-days with rows loaded from 2026-03-23 on.
SELECT payouts.*, touched.venue_id IS NOT NULL AS refreshed
FROM {{daily_payouts}} AS payouts
LEFT JOIN (
    SELECT DISTINCT venue_id, shift_date
    FROM {{raw_loads}}
    WHERE table_name <> 'audit_log' AND loaded_at >= TIMESTAMP '2026-03-23'
) AS touched USING (venue_id, shift_date)
