-- uses: valid_deliveries
SELECT publish_time::DATE AS day, wait_seconds,
    count(*) FILTER (
        publish_time >= date_trunc('minute', "timestamp") + to_seconds(60 + wait_seconds)) AS late,
    count(*) AS deliveries, late / count(*) AS late_share
FROM (SELECT *, unnest([0, 10, 60, 300, 3600, 21600, 172800]) AS wait_seconds FROM valid_deliveries)
GROUP BY 1, 2
