-- uses: valid_deliveries
SELECT 'hot' AS target, sensor, "timestamp", co, humidity, light, lpg, motion, smoke, temp
FROM valid_deliveries
WHERE is_hot
UNION ALL BY NAME
SELECT 'window' AS target, date_trunc('minute', publish_time) AS "timestamp",
    avg(temp) AS avg, count(*) AS count
FROM valid_deliveries
GROUP BY 2
