-- The valid takings of the current exports.
SELECT source, export_id, row_no, venue_id, shift_date, gross_sales, cash_tips, credit_tips
FROM {{current_records}}
WHERE dataset = 'daily_tips' AND bad_column IS NULL
