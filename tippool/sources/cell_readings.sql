-- Every way to read the rows of a relation called cells, which the including statement defines.
SELECT
    *,
    regexp_replace(stripped, '\d+', '9', 'g') AS shape,
    if(
        regexp_full_match(
            stripped, '(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})([ T]\d\d?:\d\d?(:\d\d?)?)?'
        ) AND NOT contains(stripped, '0000'),
        try_strptime(replace(stripped, 'T', ' '), [
            '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
            '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'
        ]),
        NULL
    ) AS moment,
    if(
        regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(stripped AS DOUBLE)),
        TRY_CAST(stripped AS DOUBLE),
        NULL
    ) AS amount,
    lower(stripped) IN ('true', '1', 'yes', 'y') AS flag
FROM (
    SELECT *, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM cells
)
