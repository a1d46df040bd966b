docs AS (
    -- Corpus files whose name ends in 9.txt.
    SELECT path AS filename, content, month
    FROM text_files
    WHERE starts_with(path, 's3://fulltext-store-7f3a/txt/')
      AND regexp_full_match(substr(path, length('s3://fulltext-store-7f3a/txt/') + 1),
                            '[^/_.][^/]*/[^/_.][^/]*\.txt')
      AND length > 0
      AND ends_with(path, '9.txt')
),
