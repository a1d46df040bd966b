WITH
-- include: shared_documents
-- include: corpus_tokens
-- include: term_buckets
-- include: weighted_counts
done AS (SELECT 1)
SELECT filename::BIGINT AS doc_id, idx, count, weight FROM weighted
