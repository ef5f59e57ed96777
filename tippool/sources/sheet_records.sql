-- The cells of every fetched tab under the last column that has their header.
WITH headers AS (
    SELECT
        fetch_id,
        regexp_replace(coalesce(written, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS header,
        max(place) AS place
    FROM (
        SELECT fetch_id, unnest(grid[1]) AS written, generate_subscripts(grid[1], 1) AS place
        FROM sheet_tabs
    )
    WHERE place <= 26
    GROUP BY ALL
), grid_rows AS (
    SELECT
        fetch_id, venue_id, tab_name, unnest(grid) AS texts, generate_subscripts(grid, 1) AS row_no
    FROM sheet_tabs
)
SELECT
    fetch_id, row_no::INT AS row_no, header, venue_id, tab_name, coalesce(texts[place], '') AS cell
FROM grid_rows
JOIN headers USING (fetch_id)
WHERE row_no > 1
