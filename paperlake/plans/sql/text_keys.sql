SELECT key,
       CASE WHEN lower(right(key, 4)) = '.pdf' THEN left(key, length(key) - 4) || '.txt' END AS text_key
FROM loose_pdfs
