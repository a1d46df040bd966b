WITH keys AS (
    SELECT DISTINCT substr(line, strpos(line, 'pdf')) AS source_key
    FROM listing_lines WHERE strpos(line, 'pdf') > 0
),
selected AS (
    SELECT source_key FROM keys
    WHERE length(source_key) >= 9 AND substr(source_key, length(source_key) - 8, 1) IN ('1', '2')
)
SELECT s.source_key,
       CASE WHEN starts_with(s.source_key, 'pdf/') THEN substr(s.source_key, 5) ELSE s.source_key END AS dest_key,
       a.key IS NOT NULL AS copied, a.size::BIGINT AS bytes
FROM selected s LEFT JOIN archives a ON a.key = s.source_key
