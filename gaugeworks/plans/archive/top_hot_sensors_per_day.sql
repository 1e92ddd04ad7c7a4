WITH totals AS (
    SELECT ts::DATE AS day, sensor, count(DISTINCT ts) AS hot_count, max(temp) AS max_temp
    FROM sensor_readings
    WHERE sensor IS NOT NULL AND ts IS NOT NULL AND isfinite(temp) AND temp > 26
    GROUP BY 1, 2
)
SELECT day,
    (row_number() OVER (PARTITION BY day ORDER BY hot_count DESC, max_temp DESC, sensor))::INT
        AS place,
    sensor, hot_count, max_temp
FROM totals
QUALIFY place <= 10
