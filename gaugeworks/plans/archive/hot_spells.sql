-- uses: temperature_points
WITH numbered AS (
    SELECT *, count(*) FILTER (previous_temp <= 26 OR ts > previous_ts + INTERVAL 30 MINUTE)
        OVER (PARTITION BY sensor ORDER BY ts) AS spell
    FROM temperature_points
    WHERE temp > 26
)
SELECT sensor, min(ts) AS spell_start, max(ts) AS spell_end, count(*) AS points,
    avg(temp) AS avg_temp, max(temp) AS peak_temp, first(ts ORDER BY temp DESC, ts) AS peak_ts
FROM numbered
GROUP BY sensor, spell
