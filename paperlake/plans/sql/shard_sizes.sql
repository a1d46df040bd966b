WITH keys AS (
    SELECT DISTINCT substr(line, strpos(line, 'pdf')) AS key
    FROM listing_lines WHERE strpos(line, 'pdf') > 0
),
shards AS (
    SELECT CASE WHEN length(key) >= 9 THEN substr(key, length(key) - 8, 1) END AS shard FROM keys
)
SELECT shard, count(*)::BIGINT AS keys, coalesce(shard IN ('1', '2'), false) AS selected
FROM shards GROUP BY shard
