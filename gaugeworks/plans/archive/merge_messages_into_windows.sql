-- uses: valid_messages
WITH counted AS (
    SELECT ts, temp, false AS is_message FROM sensor_readings
    UNION ALL
    SELECT "timestamp", temp, true
    FROM valid_messages m
    ANTI JOIN sensor_readings r ON r.sensor = m.sensor AND r.ts = m."timestamp"
)
SELECT date_trunc('minute', ts) AS "timestamp", avg(temp) AS avg, count(*) AS count,
    count(*) FILTER (is_message) AS added,
    CASE WHEN added = 0 THEN 'kept' WHEN added = count(*) THEN 'inserted'
        ELSE 'updated' END AS action
FROM counted
WHERE ts IS NOT NULL AND isfinite(temp)
GROUP BY 1
