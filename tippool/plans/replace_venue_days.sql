-- Shifts and takings after the source's venue-days are replaced.
WITH exported AS (SELECT * FROM {{source_rows}})
SELECT * FROM exported
UNION ALL BY NAME
SELECT * FROM {{raw_rows}} ANTI JOIN exported USING (table_name, venue_id, shift_date)
