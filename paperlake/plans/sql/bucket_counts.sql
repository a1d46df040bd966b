WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: term_buckets
occurrences AS (
    SELECT filename, unnest(words) AS term FROM tokens
)
SELECT o.filename, b.idx, count(*)::BIGINT AS count
FROM occurrences o JOIN buckets b USING (term)
GROUP BY o.filename, b.idx
