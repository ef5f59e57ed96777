-- Each record of each CSV file with the cell of every known column; empty where it has none.
WITH lines AS (
    SELECT file_id, venue_id, file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT *, string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM csv_files
    )
), split AS (
    SELECT
        *,
        [
            if(starts_with(c, '"'), replace(c[2:-3], '""', '"'), c[:-2])
            FOR c IN regexp_extract_all(line || ',', '(?:"(?:[^"]|"")*"|[^,]*),')
        ] AS cells
    FROM lines
), named AS (
    SELECT
        r.*, h.cells AS headers,
        unnest([
            'shift_date', 'employee_name', 'clock_in', 'clock_out', 'hours_worked',
            'is_mid_shift_clockout', 'gross_sales', 'cash_tips', 'credit_tips', 'role', 'is_active'
        ]) AS header
    FROM split AS r
    JOIN split AS h ON h.file_id = r.file_id AND h.n = 1
    WHERE r.n > 1 AND r.line <> ''
)
SELECT
    file_id, n::INT AS row_no, venue_id, file_name, header,
    coalesce(cells[list_position(headers, header)], '') AS cell
FROM named
