SELECT date_trunc('minute', ts) AS "timestamp", strftime("timestamp", '%Y-%m-%dT%H:%M:%S') AS label,
    avg(temp) AS avg, count(*) AS count
FROM sensor_readings
WHERE ts IS NOT NULL AND temp IS NOT NULL
GROUP BY 1
