-- People and clocked time in each clock hour of each venue.
WITH hours AS (
    SELECT *, date_trunc('hour', clock_in) + to_hours(unnest(range(25))) AS hour_start
    FROM {{staged_shifts}}
    WHERE clock_out > clock_in AND clock_out <= clock_in + INTERVAL 24 HOUR
)
SELECT
    venue_id, hour_start,
    count(DISTINCT employee_name) AS staff_count,
    sum(
        epoch_us(least(clock_out, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(clock_in, hour_start))
    ) / 1e6 AS clocked_seconds
FROM hours
WHERE hour_start < clock_out
GROUP BY ALL
