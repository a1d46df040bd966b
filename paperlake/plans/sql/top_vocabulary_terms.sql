WITH
-- include: corpus_documents
-- include: corpus_tokens
-- include: vocabulary_weights
ranked AS (
    SELECT filename, term, weight,
           row_number() OVER (PARTITION BY filename ORDER BY weight DESC, term ASC) AS rank
    FROM vweighted
)
SELECT filename, rank::INTEGER AS rank, term, weight FROM ranked WHERE rank <= 10
