-- Runs of absent dates between two dates that a venue has.
WITH present AS (
    SELECT DISTINCT table_name, venue_id, shift_date
    FROM {{raw_loads}}
    WHERE table_name <> 'audit_log'
)
SELECT
    table_name, venue_id,
    earlier.shift_date + 1 AS first_missing,
    min(later.shift_date) - 1 AS last_missing,
    (min(later.shift_date) - earlier.shift_date - 1)::INT AS missing_days
FROM present AS earlier
JOIN present AS later USING (table_name, venue_id)
WHERE later.shift_date > earlier.shift_date
GROUP BY table_name, venue_id, earlier.shift_date
HAVING missing_days > 0
