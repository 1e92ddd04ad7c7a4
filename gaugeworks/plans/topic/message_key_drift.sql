-- uses: message_members
SELECT publish_time::DATE AS day, key AS key_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
    CASE json_type WHEN 'string' THEN key = 'sensor'
        WHEN 'boolean' THEN key IN ('light', 'motion')
        WHEN 'number' THEN key IN ('timestamp', 'co', 'humidity', 'lpg', 'smoke', 'temp')
        ELSE false END AS expected
FROM message_members
GROUP BY 1, 2, 3
