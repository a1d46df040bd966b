lowered AS (
    -- Java lower-casing: a capital sigma ending a word becomes a final sigma,
    -- a dotted capital I becomes i with a combining dot above.
    SELECT filename, month,
           lower(replace(regexp_replace(content, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'),
                         'İ', 'i' || chr(775))) AS t
    FROM docs
),
tokens AS (
    -- Split at each ASCII white-space character; trailing empty tokens dropped.
    SELECT filename, month,
           CASE WHEN t = '' THEN ['']
                WHEN rtrim(t, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []
                ELSE regexp_split_to_array(
                         rtrim(t, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                         '[ \t\n\x0b\f\r]')
           END AS words
    FROM lowered
),
