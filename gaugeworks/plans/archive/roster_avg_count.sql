WITH counted AS (SELECT sensor, temp FROM sensor_readings WHERE isfinite(temp))
SELECT if(replay IS NULL, 'unlisted', 'listed') AS scope, sensor,
    coalesce(avg(temp), 0) AS avg, count(temp) AS count
FROM counted FULL JOIN sensor_roster USING (sensor)
WHERE sensor IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT 'all', '', coalesce(avg(temp), 0), count(*) FROM counted
