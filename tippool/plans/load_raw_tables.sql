-- Shifts and takings after 2026-03-28 is replaced by the source's rows.
SELECT * FROM {{source_rows}} WHERE shift_date = DATE '2026-03-28'
UNION ALL BY NAME
SELECT * FROM {{raw_rows}} WHERE shift_date <> DATE '2026-03-28'
