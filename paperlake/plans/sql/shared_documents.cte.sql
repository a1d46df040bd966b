docs AS (
    -- The shared documents table; rows without text take no part.
    SELECT doc_id::VARCHAR AS filename, text AS content, NULL AS month
    FROM documents WHERE text IS NOT NULL
),
