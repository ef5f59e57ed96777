-- Each row of documents with a number of its own, and its text with A to Z in lower case.
SELECT
    row_number() OVER (ORDER BY doc_id, text) AS doc, doc_id,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS text
FROM documents
