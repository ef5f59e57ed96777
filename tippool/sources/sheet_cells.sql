-- The named cells of every grid row, and one row of nulls for a grid row that has none.
SELECT fetch_id, row_no::INT AS row_no, venue_id, tab_name, header, cell
FROM (
    SELECT fetch_id, venue_id, tab_name, unnest(range(2, len(grid) + 1)) AS row_no FROM sheet_tabs
)
LEFT JOIN {{sheet_records}} USING (fetch_id, row_no, venue_id, tab_name)
