WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: term_buckets
occurrences AS (SELECT filename, unnest(words) AS term FROM tokens),
per_term AS (SELECT term, count(*) AS term_count FROM occurrences GROUP BY term),
pairs AS (SELECT DISTINCT o.filename, b.idx FROM occurrences o JOIN buckets b USING (term)),
bucket_df AS (SELECT idx, count(*) AS doc_freq FROM pairs GROUP BY idx),
shared AS (
    SELECT b.idx, count(*) AS n_terms, sum(p.term_count) AS term_count
    FROM buckets b JOIN per_term p USING (term)
    GROUP BY b.idx HAVING count(*) >= 2
)
SELECT s.idx, s.n_terms::BIGINT AS n_terms, s.term_count::BIGINT AS term_count, d.doc_freq::BIGINT AS doc_freq
FROM shared s JOIN bucket_df d USING (idx)
