-- Latin ligatures U+FB00..U+FB06 written as ff, fi, fl, ffi, ffl, ft, st.
SELECT path,
       replace(replace(replace(replace(replace(replace(replace(content,
           'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'ft'), 'ﬆ', 'st') AS content
FROM text_files
