docs AS (
    -- Files exactly one folder below the text root, named *.txt, not hidden, not empty.
    SELECT path AS filename, content, month
    FROM text_files
    WHERE starts_with(path, 's3://fulltext-store-7f3a/txt/')
      AND regexp_full_match(substr(path, length('s3://fulltext-store-7f3a/txt/') + 1),
                            '[^/_.][^/]*/[^/_.][^/]*\.txt')
      AND length > 0
),
