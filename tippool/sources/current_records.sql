-- All shift and tips records of the current exports.
SELECT *
FROM (
    SELECT 'csv' AS source, 'shifts' AS dataset, * RENAME (file_id AS export_id)
    FROM {{csv_shifts}}
    UNION ALL BY NAME
    SELECT 'csv' AS source, 'daily_tips' AS dataset, * RENAME (file_id AS export_id)
    FROM {{csv_tips}}
    UNION ALL BY NAME
    SELECT 'sheets' AS source, 'shifts' AS dataset, * RENAME (fetch_id AS export_id)
    FROM {{sheet_shifts}}
    UNION ALL BY NAME
    SELECT 'sheets' AS source, 'daily_tips' AS dataset, * RENAME (fetch_id AS export_id)
    FROM {{sheet_tips}}
)
SEMI JOIN {{current_exports}} USING (source, export_id)
