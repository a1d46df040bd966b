WITH
-- include: cleaned_documents
-- include: corpus_tokens
sizes AS (SELECT month, count(*) AS size FROM tokens GROUP BY month),
months AS (
    SELECT a.month, a.size, sum(b.size) AS earlier_size
    FROM sizes a JOIN sizes b ON b.month < a.month GROUP BY ALL
),
held AS (
    SELECT month, term, count(*) AS docs
    FROM (SELECT DISTINCT filename, month, unnest(words) AS term FROM tokens) GROUP BY ALL
),
counts AS (
    SELECT h.month, h.term, h.docs, m.size, m.earlier_size,
           coalesce((SELECT sum(e.docs) FROM held e WHERE e.term = h.term AND e.month < h.month), 0) AS earlier_docs
    FROM held h JOIN months m USING (month)
),
cells AS (
    SELECT month, term, docs, earlier_docs,
           unnest([{'o': docs, 'e': size * (docs + earlier_docs) / (size + earlier_size)},
                   {'o': size - docs, 'e': size * (size + earlier_size - docs - earlier_docs) / (size + earlier_size)},
                   {'o': earlier_docs, 'e': earlier_size * (docs + earlier_docs) / (size + earlier_size)},
                   {'o': earlier_size - earlier_docs,
                    'e': earlier_size * (size + earlier_size - docs - earlier_docs) / (size + earlier_size)}]) AS cell
    FROM counts WHERE docs / size > earlier_docs / earlier_size
),
scored AS (
    SELECT month, term, docs, earlier_docs,
           round(2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END), 6) AS score
    FROM cells GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY score DESC, term)::INTEGER AS rank, term,
       docs::BIGINT AS docs, earlier_docs::BIGINT AS earlier_docs, score
FROM scored QUALIFY rank <= 10
