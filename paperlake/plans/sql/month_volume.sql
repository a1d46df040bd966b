WITH
-- include: corpus_documents
-- include: corpus_tokens
doc_tokens AS (
    SELECT month, sum(len(words)) AS tokens, count(*) AS documents FROM tokens GROUP BY month
),
files AS (
    SELECT month, count(*) AS files, sum(length) AS bytes FROM text_files GROUP BY month
)
SELECT f.month, f.files::BIGINT AS files, coalesce(d.documents, 0)::BIGINT AS documents,
       f.bytes::BIGINT AS bytes, coalesce(d.tokens, 0)::BIGINT AS tokens
FROM files f LEFT JOIN doc_tokens d USING (month)
