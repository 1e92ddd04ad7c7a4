-- One point per sensor and time, with the highest finite temperature and the points beside it.
SELECT sensor, ts, max(temp) AS temp, lag(ts) OVER in_order AS previous_ts,
    lag(max(temp)) OVER in_order AS previous_temp, lead(ts) OVER in_order AS next_ts,
    lead(max(temp)) OVER in_order AS next_temp
FROM sensor_readings
WHERE sensor IS NOT NULL AND ts IS NOT NULL AND isfinite(temp)
GROUP BY sensor, ts
WINDOW in_order AS (PARTITION BY sensor ORDER BY ts)
