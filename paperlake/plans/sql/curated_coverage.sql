WITH
-- include: corpus_documents
-- include: corpus_tokens
listed AS (SELECT DISTINCT term FROM vocab_terms),
occurrences AS (
    SELECT filename, unnest(words) AS token FROM tokens
),
covered AS (
    SELECT o.filename, count(*) AS n FROM occurrences o JOIN listed l ON o.token = l.term GROUP BY o.filename
)
SELECT t.filename, len(t.words)::BIGINT AS tokens, coalesce(c.n, 0)::BIGINT AS covered,
       CASE WHEN len(t.words) > 0 THEN coalesce(c.n, 0) / len(t.words) END AS share
FROM tokens t LEFT JOIN covered c USING (filename)
