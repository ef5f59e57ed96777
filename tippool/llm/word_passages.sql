-- The up to ten words that start at each place of each document, counted from 0.
SELECT doc, place, list(word) OVER ten AS passage
FROM (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM {{alphanumeric_words}}
)
WINDOW ten AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
