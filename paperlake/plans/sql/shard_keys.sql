WITH keys AS (
    SELECT line_no, CASE WHEN strpos(line, 'pdf') > 0 THEN substr(line, strpos(line, 'pdf')) END AS key
    FROM listing_lines
)
SELECT line_no, key FROM keys
WHERE key IS NOT NULL AND length(key) >= 9 AND substr(key, length(key) - 8, 1) IN ('1', '2')
