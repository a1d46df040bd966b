WITH
-- include: corpus_documents
-- include: corpus_tokens
occurrences AS (
    SELECT filename, unnest(words) AS token FROM tokens
)
SELECT o.filename, v.idx::BIGINT AS idx, count(*)::BIGINT AS count
FROM occurrences o JOIN vocab_terms v ON o.token = v.term
GROUP BY o.filename, v.idx
