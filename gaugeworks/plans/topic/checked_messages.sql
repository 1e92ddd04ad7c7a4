-- uses: message_members
-- Each message once, with its verdict and its members as text.
WITH judged AS (
    SELECT message_id, map(list(key), list(value ->> '$')) AS fields,
        list_sort(list(key)) = ['co', 'humidity', 'light', 'lpg', 'motion', 'sensor', 'smoke',
            'temp', 'timestamp'] AS keys_fit,
        bool_and(CASE
            WHEN key = 'sensor' THEN type = 'VARCHAR'
            WHEN key IN ('light', 'motion') THEN type = 'BOOLEAN'
            WHEN key = 'timestamp' THEN type IN ('UBIGINT', 'BIGINT')
                AND TRY_CAST(value AS HUGEINT) BETWEEN 0 AND 253402300799999
            ELSE type IN ('UBIGINT', 'BIGINT', 'DOUBLE') END) AS values_fit
    FROM message_members
    GROUP BY message_id
)
SELECT message_id, publish_time, deliveries, bytes, fields,
    CASE WHEN text IS NULL THEN 'encoding'
        WHEN NOT is_object THEN 'syntax'
        WHEN keys_fit IS NOT TRUE THEN 'keys'
        WHEN NOT values_fit THEN 'value'
        ELSE 'valid' END AS verdict
FROM message_texts LEFT JOIN judged USING (message_id)
