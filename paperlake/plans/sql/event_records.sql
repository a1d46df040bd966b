WITH
-- include: event_records
done AS (SELECT 1)
SELECT message_id, received, record_pos, bucket, key, event_name, event_time FROM records
