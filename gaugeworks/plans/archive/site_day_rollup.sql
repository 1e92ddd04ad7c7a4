WITH counted AS (
    SELECT coalesce(site, 'unassigned') AS site, ts::DATE AS day, sensor, temp
    FROM sensor_readings LEFT JOIN sensor_roster USING (sensor)
    WHERE sensor IS NOT NULL AND ts IS NOT NULL AND isfinite(temp)
)
SELECT ['site_day', 'site', 'day', 'all'][grouping(site, day) + 1] AS level, site, day,
    avg(temp) AS avg, count(*) AS count, count(*) FILTER (temp > 26) AS hot_count,
    count(DISTINCT sensor) AS sensors
FROM counted
GROUP BY CUBE (site, day)
HAVING count(*) > 0
