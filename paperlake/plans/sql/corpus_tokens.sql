WITH
-- include: corpus_documents
-- include: corpus_tokens
done AS (SELECT 1)
SELECT filename, (pos - 1)::INTEGER AS pos, token
FROM (SELECT filename, unnest(words) AS token, generate_subscripts(words, 1) AS pos FROM tokens)
