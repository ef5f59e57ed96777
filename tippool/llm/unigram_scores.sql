-- Each text's log10 probability under unigrams counted on nine tenths of the documents.
WITH checksummed AS (
    -- The CRC-32 of the written id, bit by bit.
    SELECT *, xor(4294967295, list_reduce(
        flatten([[(ascii(d) >> n) & 1 FOR n IN range(8)] FOR d IN split(doc_id::VARCHAR, '')]),
        lambda crc, own: xor(crc >> 1, (xor(crc, own) & 1) * 3988292384),
        4294967295
    )) AS checksum
    FROM {{lowered_documents}}
), tokens AS (
    SELECT
        doc, doc_id, checksum % 10 IS NOT DISTINCT FROM 0 AS held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), chr(10))) AS token
    FROM checksummed
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1))))
        AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc, doc_id, held_out, train_tokens
