-- The words of each document that lie in a ten-word window of a benchmark item.
WITH items AS (
    WITH documents AS (SELECT coalesce(item_id::VARCHAR, '') AS doc_id, text FROM benchmark)
    SELECT doc_id AS item_id, words FROM {{alphanumeric_words}} WHERE len(words) > 0
), windows AS (
    SELECT
        item_id, unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items
), hits AS (
    SELECT doc, item_id, unnest(range(place, place + len(phrase))) AS word
    FROM {{word_passages}}
    JOIN windows ON passage[1] = phrase[1] AND passage[:len(phrase)] = phrase
)
SELECT
    doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM {{alphanumeric_words}} LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words
