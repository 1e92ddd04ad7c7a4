-- uses: valid_deliveries
SELECT make_timestamptz(epoch_us("timestamp") // 300000000 * 300000000) AS "timestamp",
    avg(temp) AS avg, count(*) AS count, count(*) FILTER (is_hot) AS hot_count
FROM valid_deliveries
GROUP BY 1
