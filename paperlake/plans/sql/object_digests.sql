-- Objects whose last key segment matches *.pdf (case-sensitive), non-empty, under no hidden segment.
SELECT key, content, md5(content) AS md5
FROM loose_pdfs
WHERE regexp_full_match(regexp_extract(key, '[^/]*$'), '.*\.pdf', 's')
  AND size > 0
  AND NOT regexp_matches(key, '(^|/)[_.]')
