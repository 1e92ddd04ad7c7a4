-- uses: valid_messages
WITH motions AS (
    SELECT sensor, "timestamp" AS ts, bool_or(light) AS lit,
        lag("timestamp") OVER (PARTITION BY sensor ORDER BY "timestamp") AS previous
    FROM valid_messages
    WHERE motion
    GROUP BY sensor, "timestamp"
), numbered AS (
    SELECT *, count(*) FILTER (ts > previous + INTERVAL 20 MINUTE)
        OVER (PARTITION BY sensor ORDER BY ts) AS session_no
    FROM motions
)
SELECT sensor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings,
    count(*) FILTER (lit) AS lit_readings
FROM numbered
GROUP BY sensor, session_no
