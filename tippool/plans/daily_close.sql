-- The payouts after loading 2026-03-28.
WITH loaded AS (SELECT * FROM {{load_raw_tables}})
SELECT * FROM (
    WITH
        shifts AS (SELECT * FROM loaded WHERE table_name = 'shifts'),
        daily_tips AS (SELECT * FROM loaded WHERE table_name = 'daily_tips')
    SELECT * FROM {{daily_payouts}}
)
