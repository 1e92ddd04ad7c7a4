WITH placed AS (
    SELECT * FROM sensor_readings JOIN sensor_roster USING (sensor)
    WHERE ts IS NOT NULL AND site IS NOT NULL
), hot AS (
    SELECT sensor, ts, site, max(temp) AS temp FROM placed WHERE isfinite(temp) AND temp > 26
    GROUP BY ALL
)
SELECT hot.*, m.ts AS last_motion_ts, (epoch_us(hot.ts) - epoch_us(m.ts)) // 1000 AS idle_ms
FROM hot ASOF LEFT JOIN (SELECT site, ts FROM placed WHERE motion) m
    ON hot.site = m.site AND hot.ts >= m.ts
