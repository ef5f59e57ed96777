-- The part of each person's and each venue's shifts that ended early.
WITH stored AS (
    SELECT venue_id, employee_name, count(*) AS shift_rows FROM {{named_shifts}} GROUP BY ALL
), counted AS (
    SELECT
        venue_id, employee_name, shift_rows,
        count(*) FILTER (reason = 'flagged') AS flagged_rows,
        count(*) FILTER (reason = 'short') AS short_rows
    FROM stored
    LEFT JOIN {{early_clockouts}} USING (venue_id, employee_name)
    GROUP BY ALL
)
SELECT
    *,
    (flagged_rows + short_rows) / shift_rows AS early_rate,
    sum(flagged_rows + short_rows) OVER venue / sum(shift_rows) OVER venue AS venue_early_rate
FROM counted
WINDOW venue AS (PARTITION BY venue_id)
