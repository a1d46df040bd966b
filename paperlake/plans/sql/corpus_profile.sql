WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: term_buckets
pairs AS (
    SELECT DISTINCT o.filename, b.idx
    FROM (SELECT filename, unnest(words) AS term FROM tokens) o JOIN buckets b USING (term)
),
bucket_df AS (SELECT idx, count(*) AS df FROM pairs GROUP BY idx)
SELECT (SELECT count(*) FROM tokens)::BIGINT AS documents,
       (SELECT count(*) FROM tokens WHERE len(words) = 0)::BIGINT AS empty_documents,
       (SELECT coalesce(sum(len(words)), 0) FROM tokens)::BIGINT AS tokens,
       (SELECT coalesce(sum(len(list_filter(words, lambda x: x = ''))), 0) FROM tokens)::BIGINT AS empty_tokens,
       (SELECT count(*) FROM terms)::BIGINT AS distinct_terms,
       (SELECT count(*) FROM bucket_df)::BIGINT AS buckets_used,
       (SELECT count(*) FROM pairs)::BIGINT AS pairs,
       (SELECT max(df) FROM bucket_df)::BIGINT AS max_doc_freq
