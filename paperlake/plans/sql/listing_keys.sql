SELECT line_no, CASE WHEN strpos(line, 'pdf') > 0 THEN substr(line, strpos(line, 'pdf')) END AS key
FROM listing_lines
