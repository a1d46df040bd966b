stats AS (
    SELECT term, count(*) AS term_count, count(DISTINCT filename) AS doc_freq
    FROM (SELECT filename, unnest(words) AS term FROM tokens)
    GROUP BY term
    HAVING count(DISTINCT filename) >= 2
),
vocab AS (
    SELECT * FROM (
        SELECT (row_number() OVER (ORDER BY term_count DESC, term ASC) - 1)::INTEGER AS idx,
               term, doc_freq
        FROM stats)
    WHERE idx < 65536
),
vcounts AS (
    SELECT o.filename, v.idx, v.term, count(*)::BIGINT AS count, any_value(v.doc_freq) AS doc_freq
    FROM (SELECT filename, unnest(words) AS term FROM tokens) o JOIN vocab v USING (term)
    GROUP BY o.filename, v.idx, v.term
),
n AS (SELECT count(*) AS n_docs FROM docs),
vweighted AS (
    SELECT filename, idx, term, count, count * ln((n.n_docs + 1.0) / (doc_freq + 1.0)) AS weight
    FROM vcounts, n
),
