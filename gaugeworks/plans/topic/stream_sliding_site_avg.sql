-- uses: valid_deliveries
SELECT coalesce(site, 'unassigned') AS site,
    make_timestamptz((epoch_us(publish_time) // 300000000 - steps_back) * 300000000)
        AS window_start,
    avg(temp) AS avg, max(temp) AS max_temp, count(*) AS count
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM valid_deliveries)
LEFT JOIN sensor_roster USING (sensor)
WHERE isfinite(temp)
GROUP BY 1, 2
