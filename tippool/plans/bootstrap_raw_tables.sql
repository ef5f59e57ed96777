-- What each raw table holds per date.
SELECT
    table_name, shift_date,
    count(*) AS row_count,
    count(DISTINCT venue_id) AS venue_count,
    max(loaded_at) AS last_loaded_at
FROM {{raw_loads}}
GROUP BY ALL
