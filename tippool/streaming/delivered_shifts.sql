-- Of each venue, folder and date, the valid records of the file received last.
SELECT file_id, row_no, folder, records.* EXCLUDE (file_id, row_no, bad_column)
FROM {{csv_shifts}} AS records
JOIN csv_files USING (file_id, venue_id)
WHERE bad_column IS NULL
QUALIFY rank() OVER (
    PARTITION BY venue_id, folder, shift_date ORDER BY received_at DESC, file_id DESC
) = 1
