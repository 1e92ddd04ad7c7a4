-- uses: valid_messages
-- The distance is worked out by eliminating one measure after another.
WITH plausible AS (
    SELECT * FROM (SELECT * FROM sensor_readings UNION ALL BY NAME SELECT * FROM valid_messages)
    WHERE temp BETWEEN -40 AND 80 AND humidity BETWEEN 0 AND 100 AND smoke BETWEEN 0 AND 1
        AND isfinite(temp + humidity + smoke)
), models AS (
    SELECT sensor, avg(temp) AS mean_x, avg(humidity) AS mean_y, avg(smoke) AS mean_z,
        stddev_samp(temp) AS sd_x, stddev_samp(humidity) AS sd_y, stddev_samp(smoke) AS sd_z,
        corr(temp, humidity) AS xy, corr(temp, smoke) AS xz, 1 - xy * xy AS left_y,
        (corr(humidity, smoke) - xy * xz) / left_y AS yz, 1 - xz * xz - yz * yz * left_y AS left_z
    FROM plausible
    WHERE message_id IS NULL
    GROUP BY sensor
    HAVING count(*) >= 30 AND min(temp) < max(temp) AND min(humidity) < max(humidity)
        AND min(smoke) < max(smoke) AND left_y > 0 AND left_y * left_z >= 1e-6
), scored AS (
    SELECT message_id, sensor, "timestamp", (temp - mean_x) / sd_x AS x,
        (humidity - mean_y) / sd_y - xy * x AS y, (smoke - mean_z) / sd_z - xz * x - yz * y AS z,
        x * x + y * y / left_y + z * z / left_z AS score
    FROM plausible LEFT JOIN models USING (sensor)
    WHERE message_id IS NOT NULL
)
SELECT message_id, sensor, "timestamp", score, score > 16.27 AS is_outlier FROM scored
