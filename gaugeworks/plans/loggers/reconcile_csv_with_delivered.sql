-- uses: good_lines, valid_messages
WITH arrived AS (
    SELECT sensor, ts, temp FROM sensor_readings
    UNION
    SELECT sensor, "timestamp", temp FROM valid_messages
), fates AS (
    SELECT g.sensor, g.ts, count(a.ts) > 0 AS arrived, bool_or(g.temp = a.temp) IS TRUE AS agrees
    FROM good_lines g LEFT JOIN arrived a ON g.sensor = a.sensor AND g.ts = a.ts
    GROUP BY 1, 2
)
SELECT sensor, ts::DATE AS day, count(*) AS logged, count(*) FILTER (arrived) AS delivered,
    count(*) FILTER (NOT arrived) AS lost, count(*) FILTER (arrived AND NOT agrees) AS differing
FROM fates
GROUP BY 1, 2
