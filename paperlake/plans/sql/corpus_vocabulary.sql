WITH
-- include: corpus_documents
-- include: corpus_tokens
stats AS (
    SELECT term, count(*)::BIGINT AS term_count, count(DISTINCT filename)::BIGINT AS doc_freq
    FROM (SELECT filename, unnest(words) AS term FROM tokens)
    GROUP BY term
    HAVING count(DISTINCT filename) >= 2
),
ranked AS (
    SELECT (row_number() OVER (ORDER BY term_count DESC, term ASC) - 1)::INTEGER AS idx,
           term, term_count, doc_freq
    FROM stats
)
SELECT idx, term, term_count, doc_freq FROM ranked WHERE idx < 65536
