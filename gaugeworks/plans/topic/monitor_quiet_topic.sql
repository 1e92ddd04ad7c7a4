-- uses: valid_deliveries
SELECT halt, "timestamp", avg, count
FROM (
    SELECT date_trunc('minute', publish_time) AS "timestamp", avg(temp) AS avg, count(*) AS count
    FROM valid_deliveries
    GROUP BY 1
)
JOIN (
    VALUES (1, TIMESTAMPTZ '2025-03-31 12:00:30+00'), (2, TIMESTAMPTZ '2025-04-01 13:15:00+00'),
        (3, TIMESTAMPTZ 'infinity')
) AS halts(halt, clock) ON "timestamp" + INTERVAL 1 MINUTE <= clock
