-- Employee-days whose shifts add up to more time than they cover.
WITH edges AS (
    SELECT
        venue_id, shift_date, employee_name,
        unnest([epoch_us(clock_in), epoch_us(clock_out)]) AS moment,
        unnest([1, -1]) AS step
    FROM {{staged_shifts}}
    WHERE clock_out > clock_in
), stretches AS (
    SELECT *, sum(step) OVER timeline AS depth, lead(moment) OVER timeline - moment AS micros
    FROM edges
    WINDOW timeline AS (PARTITION BY venue_id, shift_date, employee_name ORDER BY moment)
)
SELECT
    venue_id, shift_date, employee_name,
    count(*) // 2 AS shift_count,
    sum(depth * micros) / 1e6 AS clocked_seconds,
    sum(micros) FILTER (depth > 0) / 1e6 AS covered_seconds,
    sum((depth - 1) * micros) FILTER (depth > 0) / 1e6 AS excess_seconds
FROM stretches
GROUP BY ALL
HAVING excess_seconds > 0
