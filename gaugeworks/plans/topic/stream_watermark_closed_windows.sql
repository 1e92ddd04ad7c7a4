-- uses: valid_deliveries
WITH trusted AS (
    SELECT epoch_us(publish_time) // 43200000000 AS half_day, "timestamp" AS taken, temp,
        date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS minute_end
    FROM valid_deliveries
    WHERE "timestamp" <= publish_time + INTERVAL 5 MINUTE
), watermarks AS (
    SELECT half_day,
        max(max(taken)) OVER (ORDER BY half_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 MINUTE AS on_arrival,
        max(max(taken)) OVER () - INTERVAL 1 MINUTE AS at_end
    FROM trusted
    GROUP BY half_day
)
SELECT minute_end - INTERVAL 1 MINUTE AS "timestamp", avg(temp) AS avg, count(*) AS count
FROM trusted JOIN watermarks USING (half_day)
WHERE minute_end <= at_end AND (on_arrival IS NULL OR minute_end > on_arrival)
GROUP BY minute_end
