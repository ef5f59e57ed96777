-- The records of all fetches of the takings tab.
WITH cells AS (SELECT * FROM {{sheet_cells}} WHERE tab_name = 'DailyTips')
SELECT
    fetch_id, row_no, venue_id,
    max(moment::DATE) FILTER (header = 'shift_date' AND shape = '9-9-9') AS shift_date,
    max(amount) FILTER (header = 'gross_sales') AS gross_sales,
    CASE WHEN bool_or(header = 'cash_tips' AND is_given)
        THEN max(amount) FILTER (header = 'cash_tips') ELSE 0 END AS cash_tips,
    CASE WHEN bool_or(header = 'credit_tips' AND is_given)
        THEN max(amount) FILTER (header = 'credit_tips') ELSE 0 END AS credit_tips,
    CASE
        WHEN shift_date IS NULL THEN 'shift_date'
        WHEN gross_sales IS NULL THEN 'gross_sales'
        WHEN cash_tips IS NULL THEN 'cash_tips'
        WHEN credit_tips IS NULL THEN 'credit_tips'
    END AS bad_column
FROM (SELECT *, cell <> '' AND lower(stripped) <> 'nan' AS is_given FROM {{cell_readings}})
GROUP BY fetch_id, row_no, venue_id
