SELECT window_seconds, time_bucket(to_seconds(window_seconds), ts) AS "timestamp",
    avg(temp) AS avg, count(*) AS count, count(DISTINCT date_trunc('minute', ts)) AS minutes
FROM (SELECT ts, temp, unnest([900, 3600, 86400]) AS window_seconds FROM sensor_readings)
WHERE ts IS NOT NULL AND isfinite(temp)
GROUP BY 1, 2
