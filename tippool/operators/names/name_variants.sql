-- All pairs of a venue's names whose folded forms are at most one edit apart.
WITH names AS (
    SELECT DISTINCT
        venue_id, employee_name,
        regexp_replace(lower(nfc_normalize(employee_name)), '[\t-\r\x85\pZ]+', ' ', 'g') AS folded
    FROM {{staged_shifts}}
    WHERE employee_name <> ''
), pairs AS (
    SELECT
        venue_id, a.employee_name AS name_a, b.employee_name AS name_b,
        a.folded AS x, b.folded AS y,
        list_position([x[i] = y[i] FOR i IN range(1, length(x) + 2)], false) AS differs_at
    FROM names AS a
    JOIN names AS b USING (venue_id)
    WHERE a.employee_name < b.employee_name AND abs(length(a.folded) - length(b.folded)) <= 1
)
SELECT venue_id, name_a, name_b, (x <> y)::INT AS distance
FROM pairs
WHERE x = y
    OR substr(x, differs_at + 1) = substr(y, differs_at + 1)
    OR substr(x, differs_at + 1) = substr(y, differs_at)
    OR substr(x, differs_at) = substr(y, differs_at + 1)
