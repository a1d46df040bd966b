SELECT message_id, count(*)::BIGINT AS deliveries, min(received) AS first_received,
       max(received) AS last_received,
       bool_or(CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.Records') = 'ARRAY', false)
                    ELSE false END) AS parseable
FROM object_events
GROUP BY message_id
