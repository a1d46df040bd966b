WITH
docs AS (
    -- Corpus files (the model) and shared documents (weighted), told apart by src.
    SELECT 'c' AS src, path AS filename, content, month
    FROM text_files
    WHERE starts_with(path, 's3://fulltext-store-7f3a/txt/')
      AND regexp_full_match(substr(path, length('s3://fulltext-store-7f3a/txt/') + 1),
                            '[^/_.][^/]*/[^/_.][^/]*\.txt')
      AND length > 0
    UNION ALL
    SELECT 'd' AS src, doc_id::VARCHAR AS filename, text AS content, NULL AS month
    FROM documents WHERE text IS NOT NULL
),
tagged AS (SELECT src, filename FROM docs),
-- include: corpus_tokens
-- include: term_buckets
counts AS (
    SELECT t.src, o.filename, b.idx, count(*)::BIGINT AS count
    FROM (SELECT filename, unnest(words) AS term FROM tokens) o
    JOIN buckets b USING (term)
    JOIN tagged t USING (filename)
    GROUP BY t.src, o.filename, b.idx
),
model AS (SELECT idx, count(*) AS doc_freq FROM counts WHERE src = 'c' GROUP BY idx),
n AS (SELECT count(*) AS n_docs FROM docs WHERE src = 'c')
SELECT c.filename::BIGINT AS doc_id, c.idx, c.count,
       c.count * ln((n.n_docs + 1.0) / (coalesce(m.doc_freq, 0) + 1.0)) AS weight
FROM counts c LEFT JOIN model m USING (idx), n
WHERE c.src = 'd'
