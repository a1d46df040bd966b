WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: term_buckets
occurrences AS (
    SELECT filename, unnest(words) AS term FROM tokens
)
SELECT term, b.idx, count(*)::BIGINT AS term_count, count(DISTINCT filename)::BIGINT AS doc_freq
FROM occurrences JOIN buckets b USING (term)
GROUP BY term, b.idx
