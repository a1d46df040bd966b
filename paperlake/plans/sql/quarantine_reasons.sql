WITH checked AS (
    SELECT message_id, received,
           CASE WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN coalesce(json_type(body, '$.Records'), '') <> 'ARRAY' THEN 'no_records'
                WHEN json_array_length(body, '$.Records') > len(list_filter(
                         json_extract_string(body, '$.Records[*].s3.bucket.name'), lambda x: x IS NOT NULL))
                  OR json_array_length(body, '$.Records') > len(list_filter(
                         json_extract_string(body, '$.Records[*].s3.object.key'), lambda x: x IS NOT NULL))
                THEN 'bad_record'
           END AS reason
    FROM object_events
)
SELECT message_id, received, reason FROM checked WHERE reason IS NOT NULL
