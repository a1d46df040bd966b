WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: term_buckets
pairs AS (
    SELECT DISTINCT o.filename, b.idx
    FROM (SELECT filename, unnest(words) AS term FROM tokens) o JOIN buckets b USING (term)
),
n AS (SELECT count(*) AS n_docs FROM docs)
SELECT idx, count(*)::BIGINT AS doc_freq,
       ln((any_value(n_docs) + 1.0) / (count(*) + 1.0)) AS idf
FROM pairs, n
GROUP BY idx
