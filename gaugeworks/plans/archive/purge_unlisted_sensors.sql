SELECT date_trunc('minute', ts) AS "timestamp",
    count(*) FILTER (NOT stays) AS erased,
    count(*) FILTER (stays) AS archive_rows,
    count(*) FILTER (stays AND temp > 26 AND NOT isnan(temp)) AS hot_rows,
    avg(temp) FILTER (stays) AS avg,
    count(temp) FILTER (stays) AS count
FROM (
    SELECT ts, temp, sensor IS NULL OR sensor IN (SELECT sensor FROM sensor_roster) AS stays
    FROM sensor_readings
    WHERE ts IS NOT NULL
)
GROUP BY 1
