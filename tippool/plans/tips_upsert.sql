-- One row per venue-day: the source's last, else the best stored one.
WITH candidates AS (
    SELECT *, TIMESTAMP '2026-04-13 09:00:00' AS loaded_at FROM {{extract_daily_tips}}
    UNION ALL BY NAME
    SELECT * FROM {{raw_rows}} WHERE table_name = 'daily_tips'
), counted AS (
    SELECT *, count(table_name) OVER (PARTITION BY venue_id, shift_date) AS stored_rows
    FROM candidates
)
SELECT
    venue_id, shift_date, gross_sales, cash_tips, credit_tips, loaded_at,
    CASE WHEN export_id IS NULL THEN 'kept' WHEN stored_rows > 0 THEN 'updated' ELSE 'inserted' END
        AS action,
    stored_rows
FROM counted
QUALIFY row_number() OVER (
    PARTITION BY venue_id, shift_date
    ORDER BY
        export_id DESC NULLS LAST, row_no DESC, loaded_at DESC NULLS LAST,
        gross_sales DESC NULLS LAST, cash_tips DESC NULLS LAST, credit_tips DESC NULLS LAST
) = 1
