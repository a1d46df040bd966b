WITH
-- include: event_records
announced AS (
    SELECT bucket, key, count(DISTINCT message_id) AS messages
    FROM records
    WHERE starts_with(event_name, 'ObjectCreated:') AND bucket IS NOT NULL AND key IS NOT NULL
    GROUP BY bucket, key
),
stored AS (
    SELECT 'tar-landing-c41d' AS bucket, key FROM archives
    UNION ALL
    SELECT 'pdf-inbox-9b2e' AS bucket, key FROM loose_pdfs
)
SELECT coalesce(a.bucket, s.bucket) AS bucket, coalesce(a.key, s.key) AS key,
       a.messages IS NOT NULL AS notified, s.key IS NOT NULL AS present,
       coalesce(a.messages, 0)::BIGINT AS messages
FROM announced a FULL OUTER JOIN stored s ON a.bucket = s.bucket AND a.key = s.key
