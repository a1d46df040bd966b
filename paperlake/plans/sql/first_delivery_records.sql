WITH
-- include: event_records
ranked AS (
    SELECT *, min(received) OVER (PARTITION BY message_id, record_pos) AS first_received,
           row_number() OVER (PARTITION BY message_id, record_pos ORDER BY received) AS rn
    FROM records
)
SELECT message_id, record_pos, bucket, key, event_name, event_time, first_received
FROM ranked WHERE rn = 1
