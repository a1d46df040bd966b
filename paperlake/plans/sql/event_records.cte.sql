parsed AS (
    -- Bodies that are JSON with a Records array; anything else yields no record.
    SELECT message_id, received,
           CASE WHEN json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'
                THEN json_extract(body, '$.Records') END AS recs
    FROM object_events
),
positions AS (
    SELECT message_id, received, recs, unnest(range(json_array_length(recs)::BIGINT)) AS pos
    FROM parsed WHERE recs IS NOT NULL
),
records AS (
    -- Keys are URL-decoded with '+' read as a space.
    SELECT message_id, received, pos::INTEGER AS record_pos,
           json_extract_string(recs, '$[' || pos || '].s3.bucket.name') AS bucket,
           url_decode(replace(json_extract_string(recs, '$[' || pos || '].s3.object.key'), '+', ' ')) AS key,
           json_extract_string(recs, '$[' || pos || '].eventName') AS event_name,
           try_cast(json_extract_string(recs, '$[' || pos || '].eventTime') AS TIMESTAMPTZ) AS event_time
    FROM positions
),
