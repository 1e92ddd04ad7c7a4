-- uses: valid_deliveries
SELECT sensor, "timestamp", message_id, co, humidity, light, lpg, motion, smoke, temp,
    count(*) OVER (PARTITION BY sensor, "timestamp") AS copies
FROM valid_deliveries
QUALIFY row_number() OVER (PARTITION BY sensor, "timestamp" ORDER BY publish_time, message_id) = 1
