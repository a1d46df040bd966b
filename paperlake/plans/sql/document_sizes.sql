WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: term_buckets
doc_buckets AS (
    SELECT o.filename, count(DISTINCT b.idx) AS nb
    FROM (SELECT filename, unnest(words) AS term FROM tokens) o JOIN buckets b USING (term)
    GROUP BY o.filename
)
SELECT t.filename, length(d.content)::BIGINT AS chars, len(t.words)::BIGINT AS tokens,
       len(list_filter(t.words, lambda x: x = ''))::BIGINT AS empty_tokens,
       len(list_distinct(t.words))::BIGINT AS distinct_terms,
       coalesce(db.nb, 0)::BIGINT AS buckets
FROM tokens t JOIN docs d USING (filename) LEFT JOIN doc_buckets db USING (filename)
