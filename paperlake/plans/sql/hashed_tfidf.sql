WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: term_buckets
counts AS (
    SELECT o.filename, b.idx, count(*)::BIGINT AS count
    FROM (SELECT filename, unnest(words) AS term FROM tokens) o JOIN buckets b USING (term)
    GROUP BY o.filename, b.idx
),
df AS (SELECT idx, count(*) AS doc_freq FROM counts GROUP BY idx),
n AS (SELECT count(*) AS n_docs FROM docs)
SELECT c.filename, c.idx, c.count,
       c.count * ln((n.n_docs + 1.0) / (df.doc_freq + 1.0)) AS weight
FROM counts c JOIN df USING (idx), n
