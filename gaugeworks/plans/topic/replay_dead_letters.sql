-- uses: checked_messages
WITH lowered AS (
    SELECT message_id, lower(key) AS name, type, value ->> '$' AS text
    FROM message_members JOIN checked_messages USING (message_id)
    WHERE verdict IN ('keys', 'value')
    QUALIFY row_number() OVER (PARTITION BY message_id, lower(key) ORDER BY place DESC) = 1
), repaired AS (
    SELECT message_id, map(list(name), list(text)) AS fields
    FROM lowered
    WHERE CASE
        WHEN name = 'sensor' THEN type = 'VARCHAR'
        WHEN name IN ('light', 'motion') THEN type = 'BOOLEAN'
        WHEN name = 'timestamp' THEN type IN ('UBIGINT', 'BIGINT')
            AND TRY_CAST(text AS HUGEINT) BETWEEN 0 AND 253402300799999
        WHEN name IN ('co', 'humidity', 'lpg', 'smoke', 'temp')
            THEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            OR (regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(text AS DOUBLE))) END
    GROUP BY message_id
    HAVING count(*) = 9
)
SELECT message_id, fields['sensor'] AS sensor, fields['timestamp']::BIGINT AS "timestamp",
    fields['co']::DOUBLE AS co, fields['humidity']::DOUBLE AS humidity,
    fields['light']::BOOLEAN AS light, fields['lpg']::DOUBLE AS lpg,
    fields['motion']::BOOLEAN AS motion, fields['smoke']::DOUBLE AS smoke,
    fields['temp']::DOUBLE AS temp
FROM repaired
