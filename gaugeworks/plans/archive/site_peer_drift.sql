WITH means AS MATERIALIZED (
    SELECT sensor, ts::DATE AS day, site, avg(temp) AS sensor_avg
    FROM sensor_readings JOIN sensor_roster USING (sensor)
    WHERE ts IS NOT NULL AND site IS NOT NULL AND isfinite(temp)
    GROUP BY ALL
)
SELECT a.sensor, day, site, a.sensor_avg, count(*) AS peers, median(b.sensor_avg) AS peer_median,
    abs(a.sensor_avg - peer_median) > 3 AS drifting
FROM means a JOIN means b USING (site, day)
WHERE a.sensor <> b.sensor
GROUP BY 1, 2, 3, 4
HAVING peers >= 2
