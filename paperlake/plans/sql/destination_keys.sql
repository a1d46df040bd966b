WITH keys AS (
    SELECT line_no, CASE WHEN strpos(line, 'pdf') > 0 THEN substr(line, strpos(line, 'pdf')) END AS key
    FROM listing_lines
)
SELECT line_no, key, CASE WHEN starts_with(key, 'pdf/') THEN substr(key, 5) ELSE key END AS dest_key
FROM keys WHERE key IS NOT NULL
