SELECT doc_id,
       (1001 + ((doc_id % 12) + 12) % 12)::VARCHAR || '/' || (1001 + ((doc_id % 12) + 12) % 12)::VARCHAR
       || '.' || printf('%04d', doc_id) || '.pdf' AS key
FROM documents
