-- uses: valid_messages
SELECT sensor, message_id, "timestamp", co, humidity, light, lpg, motion, smoke, temp, is_hot
FROM valid_messages
WHERE "timestamp" <= publish_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY "timestamp" DESC, message_id DESC) = 1
