-- The latest version of each export, of the kind that its venue uses.
SELECT 'csv' AS source, first(file_id ORDER BY received_at DESC, file_id DESC) AS export_id
FROM csv_files JOIN venues USING (venue_id)
WHERE lower(data_source) IS DISTINCT FROM 'sheets'
GROUP BY venue_id, folder, file_name
UNION ALL
SELECT 'sheets', first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC)
FROM sheet_tabs JOIN venues USING (venue_id)
WHERE lower(data_source) = 'sheets'
GROUP BY venue_id, tab_name
