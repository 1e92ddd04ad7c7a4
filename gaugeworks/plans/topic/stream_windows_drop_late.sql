-- uses: valid_deliveries
WITH timed AS (
    SELECT date_trunc('minute', "timestamp") AS start, temp,
        publish_time >= start + INTERVAL 1 MINUTE AS is_late
    FROM valid_deliveries
)
SELECT start AS "timestamp", avg(temp) FILTER (NOT is_late) AS avg,
    count(*) FILTER (NOT is_late) AS count, count(*) FILTER (is_late) AS late_count
FROM timed
GROUP BY start
HAVING NOT bool_and(is_late)
