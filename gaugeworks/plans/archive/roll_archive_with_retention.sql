-- uses: valid_messages
SELECT sensor, ts::DATE AS day,
    CASE WHEN ts::DATE < (SELECT max(publish_time)::DATE - 2 FROM sensor_messages)
        THEN 'summary' ELSE 'archive' END AS tier,
    count(*) AS readings, count(finite) AS temps,
    avg(finite) AS avg_temp, min(finite) AS min_temp, max(finite) AS max_temp
FROM (
    SELECT sensor, ts, CASE WHEN isfinite(temp) THEN temp END AS finite
    FROM (
        SELECT sensor, ts, temp FROM sensor_readings WHERE sensor IS NOT NULL AND ts IS NOT NULL
        UNION ALL
        SELECT sensor, "timestamp", temp FROM valid_messages
    )
)
GROUP BY 1, 2, 3
