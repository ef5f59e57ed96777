-- What would stop each venue's strict load of 2026-03-28.
WITH filled AS (
    SELECT 'csv' AS source, file_id AS export_id, row_no, list(header) AS headers
    FROM {{csv_cells}}
    WHERE NOT regexp_full_match(cell, '[\t-\r\x85\pZ]*')
    GROUP BY ALL
), counted AS (
    SELECT
        venue_id, dataset,
        count(row_no) AS records,
        count(bad_column) AS rejected,
        count(bad_column) FILTER (
            source = 'sheets'
            OR shift_date = DATE '2026-03-28'
            OR shift_date IS NULL AND list_contains(headers, 'shift_date')
            OR dataset = 'shifts' AND clock_in IS NULL AND list_contains(headers, 'clock_in')
        ) AS blocking
    FROM (SELECT venue_id, unnest(['shifts', 'daily_tips']) AS dataset FROM venues)
    LEFT JOIN {{current_records}} USING (venue_id, dataset)
    LEFT JOIN filled USING (source, export_id, row_no)
    GROUP BY ALL
)
SELECT *, sum(blocking) OVER (PARTITION BY venue_id) = 0 AS may_load FROM counted
