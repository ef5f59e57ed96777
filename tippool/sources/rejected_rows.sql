-- The bad records of the current exports with their offending cells.
SELECT source, export_id, row_no, venue_id, dataset, bad_column, coalesce(cell, '') AS bad_value
FROM {{current_records}}
LEFT JOIN (
    SELECT 'csv' AS source, file_id AS export_id, row_no, header AS bad_column, cell
    FROM {{csv_cells}}
    UNION ALL
    SELECT 'sheets', fetch_id, row_no, header, cell FROM {{sheet_records}}
) USING (source, export_id, row_no, bad_column)
WHERE bad_column IS NOT NULL
