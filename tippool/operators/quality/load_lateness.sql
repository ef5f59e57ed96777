-- Venues loaded later than the day after the business date.
SELECT
    table_name, shift_date,
    count(*) AS venue_count,
    count(*) FILTER (loaded_on > shift_date + 1) AS late_venues,
    count(*) FILTER (loaded_on IS NULL) AS unknown_venues,
    (max(greatest(loaded_on - (shift_date + 1), 0)) FILTER (loaded_on IS NOT NULL))::INT
        AS max_delay_days
FROM (
    SELECT table_name, venue_id, shift_date, max(loaded_at)::DATE AS loaded_on
    FROM {{raw_loads}}
    WHERE table_name <> 'audit_log'
    GROUP BY ALL
)
GROUP BY ALL
