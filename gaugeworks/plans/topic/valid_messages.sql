-- uses: checked_messages
-- Each valid message once, typed.
SELECT message_id, publish_time, fields['sensor'] AS sensor,
    make_timestamptz(fields['timestamp']::BIGINT * 1000) AS "timestamp",
    fields['co']::DOUBLE AS co, fields['humidity']::DOUBLE AS humidity,
    fields['light']::BOOLEAN AS light, fields['lpg']::DOUBLE AS lpg,
    fields['motion']::BOOLEAN AS motion, fields['smoke']::DOUBLE AS smoke,
    fields['temp']::DOUBLE AS temp, temp > 26 AND NOT isnan(temp) AS is_hot
FROM checked_messages
WHERE verdict = 'valid'
