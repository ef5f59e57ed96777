-- The venue, date and load time of every row of the three raw tables.
SELECT 'shifts' AS table_name, venue_id, shift_date, loaded_at FROM shifts
UNION ALL
SELECT 'daily_tips', venue_id, shift_date, loaded_at FROM daily_tips
UNION ALL
SELECT 'audit_log', venue_id, shift_date, loaded_at FROM audit_log
