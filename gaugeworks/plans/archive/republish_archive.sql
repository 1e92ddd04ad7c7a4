SELECT sensor, date_trunc('millisecond', ts) AS "timestamp", * EXCLUDE (sensor, ts)
FROM sensor_readings
WHERE COLUMNS(*) IS NOT NULL AND year(ts) BETWEEN 1970 AND 9999
