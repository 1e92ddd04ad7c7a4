-- uses: valid_messages
WITH minutes AS (
    SELECT site, date_trunc('minute', publish_time) AS minute_start,
        count(*) FILTER (smoke > 0.04 AND NOT isnan(smoke)) AS smoky_count,
        max(smoke) FILTER (NOT isnan(smoke)) AS max_smoke,
        count(*) FILTER (is_hot) AS hot, max(temp) FILTER (is_hot) AS hottest
    FROM valid_messages JOIN sensor_roster USING (sensor)
    WHERE site IS NOT NULL
    GROUP BY 1, 2
)
SELECT site, minute_start, smoky_count, max_smoke,
    (sum(hot) OVER recent)::BIGINT AS hot_count, max(hottest) OVER recent AS max_temp
FROM minutes
WINDOW recent AS (PARTITION BY site ORDER BY minute_start RANGE INTERVAL 5 MINUTE PRECEDING)
QUALIFY smoky_count > 0 AND hot_count > 0
