-- uses: temperature_points
WITH numbered AS (
    SELECT *, count(*) FILTER (temp <> previous_temp) OVER (PARTITION BY sensor ORDER BY ts) AS run
    FROM temperature_points
)
SELECT sensor, min(ts) AS run_start, max(ts) AS run_end, count(*) AS points, temp
FROM numbered
GROUP BY sensor, run, temp
HAVING points >= 6 AND run_end >= run_start + INTERVAL 60 MINUTE
