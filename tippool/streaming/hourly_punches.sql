-- The valid punches of each venue and clock hour, by kind.
SELECT
    venue_id, date_trunc('hour', punched_at) AS hour_start,
    count(*) FILTER (punch_type = 'clock_in') AS clock_ins,
    count(*) FILTER (punch_type = 'clock_out') AS clock_outs,
    count(*) FILTER (punch_type = 'clock_out' AND is_mid_shift_clockout) AS mid_shift_clockouts
FROM {{validated_punches}}
WHERE bad_column IS NULL
GROUP BY ALL
