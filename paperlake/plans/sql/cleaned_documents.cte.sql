docs AS (
    -- Corpus files with ligatures expanded and ASCII quotes deleted.
    SELECT path AS filename, month,
           replace(replace(replace(replace(replace(replace(replace(replace(replace(content,
               'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'ft'), 'ﬆ', 'st'),
               '"', ''), '''', '') AS content
    FROM text_files
    WHERE starts_with(path, 's3://fulltext-store-7f3a/txt/')
      AND regexp_full_match(substr(path, length('s3://fulltext-store-7f3a/txt/') + 1),
                            '[^/_.][^/]*/[^/_.][^/]*\.txt')
      AND length > 0
),
