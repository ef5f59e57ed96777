-- The records of all files of daily takings.
WITH cells AS (SELECT * FROM {{csv_cells}} WHERE file_name = 'daily_tips.csv')
SELECT
    file_id, row_no, venue_id,
    max(moment::DATE) FILTER (header = 'shift_date' AND shape NOT LIKE '%:%') AS shift_date,
    max(amount) FILTER (header = 'gross_sales') AS gross_sales,
    max(tip) FILTER (header = 'cash_tips') AS cash_tips,
    max(tip) FILTER (header = 'credit_tips') AS credit_tips,
    CASE
        WHEN shift_date IS NULL THEN 'shift_date'
        WHEN gross_sales IS NULL THEN 'gross_sales'
        WHEN cash_tips IS NULL THEN 'cash_tips'
        WHEN credit_tips IS NULL THEN 'credit_tips'
    END AS bad_column
FROM (SELECT *, if(lower(stripped) IN ('', 'nan'), 0, amount) AS tip FROM {{cell_readings}})
GROUP BY file_id, row_no, venue_id
