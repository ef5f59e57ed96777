-- Null and meaningless values in each column of the raw tables, per business date.
WITH cells AS (
    SELECT 'shifts' AS table_name, *
    FROM (SELECT shift_date AS business_date, COLUMNS(*)::VARCHAR FROM shifts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (business_date)))
    UNION ALL
    SELECT 'daily_tips', *
    FROM (SELECT shift_date AS business_date, COLUMNS(*)::VARCHAR FROM daily_tips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (business_date)))
    UNION ALL
    SELECT 'audit_log', *
    FROM (SELECT shift_date AS business_date, COLUMNS(*)::VARCHAR FROM audit_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (business_date)))
)
SELECT
    table_name, business_date AS shift_date, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (if(
        column_name IN ('audit_id', 'employee_name', 'event_type'),
        regexp_full_match(cell, '[\t-\r\x85\pZ]*'),
        cell IN ('nan', '-nan', 'inf', '-inf')
    )) AS unusable_count
FROM cells
GROUP BY ALL
