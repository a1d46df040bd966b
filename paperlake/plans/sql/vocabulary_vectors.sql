WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: vocabulary_weights
vectors AS (
    SELECT filename, list(idx ORDER BY idx) AS indices, list(count::DOUBLE ORDER BY idx) AS counts,
           list(weight ORDER BY idx) AS weights
    FROM vweighted GROUP BY filename
)
SELECT d.content, d.filename, t.words,
       coalesce(v.indices, []) AS raw_indices, coalesce(v.counts, []) AS raw_values,
       coalesce(v.indices, []) AS feature_indices, coalesce(v.weights, []) AS feature_values
FROM docs d JOIN tokens t USING (filename) LEFT JOIN vectors v USING (filename)
