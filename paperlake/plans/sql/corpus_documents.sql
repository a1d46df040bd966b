WITH
-- include: corpus_documents
done AS (SELECT 1)
SELECT filename, content FROM docs
