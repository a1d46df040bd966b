WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: vocabulary_weights
done AS (SELECT 1)
SELECT filename, idx, term, count, weight FROM vweighted
