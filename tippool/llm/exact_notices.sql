-- The exact occurrences of the three base licence phrases in each document.
WITH phrases(label, phrase) AS (
    VALUES
        ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
), found AS (
    SELECT doc, place, label FROM {{word_passages}} JOIN phrases ON passage[:len(phrase)] = phrase
)
SELECT
    doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM {{alphanumeric_words}} LEFT JOIN found USING (doc)
GROUP BY doc, doc_id, n_words
