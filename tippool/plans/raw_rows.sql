-- The stored shifts and takings in one listing, with NaN as null.
SELECT
    'shifts' AS table_name,
    * REPLACE (if(isnan(hours_worked), NULL, hours_worked) AS hours_worked)
FROM shifts
UNION ALL BY NAME
SELECT
    'daily_tips' AS table_name,
    * REPLACE (
        if(isnan(gross_sales), NULL, gross_sales) AS gross_sales,
        if(isnan(cash_tips), NULL, cash_tips) AS cash_tips,
        if(isnan(credit_tips), NULL, credit_tips) AS credit_tips
    )
FROM daily_tips
