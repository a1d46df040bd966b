WITH
-- include: corpus_documents
done AS (SELECT 1)
SELECT filename,
       (length(content) - length(regexp_replace(content, '[ﬀ-ﬆ]', '', 'g')))::BIGINT AS ligatures,
       (length(content) - length(regexp_replace(content, '["'']', '', 'g')))::BIGINT AS quotes,
       length(content)::BIGINT AS chars_before,
       length(replace(replace(replace(replace(replace(replace(replace(replace(replace(content,
           'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'ft'), 'ﬆ', 'st'),
           '"', ''), '''', ''))::BIGINT AS chars_after
FROM docs
WHERE regexp_matches(content, '[ﬀ-ﬆ"'']')
