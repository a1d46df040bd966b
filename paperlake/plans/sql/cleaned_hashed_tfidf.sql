WITH
-- include: cleaned_documents
-- include: corpus_tokens
-- include: term_buckets
-- include: weighted_counts
done AS (SELECT 1)
SELECT filename, idx, count, weight FROM weighted
