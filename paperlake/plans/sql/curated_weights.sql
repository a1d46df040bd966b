WITH
-- include: corpus_documents
-- include: corpus_tokens
counts AS (
    SELECT o.filename, v.idx::BIGINT AS idx, count(*)::BIGINT AS count
    FROM (SELECT filename, unnest(words) AS token FROM tokens) o JOIN vocab_terms v ON o.token = v.term
    GROUP BY o.filename, v.idx
),
df AS (SELECT idx, count(*) AS doc_freq FROM counts GROUP BY idx),
n AS (SELECT count(*) AS n_docs FROM docs)
SELECT c.filename, c.idx, c.count, c.count * ln((n.n_docs + 1.0) / (df.doc_freq + 1.0)) AS weight
FROM counts c JOIN df USING (idx), n
