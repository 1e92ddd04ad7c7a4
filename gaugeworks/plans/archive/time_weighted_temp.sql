-- uses: temperature_points
WITH holds AS (
    SELECT sensor, temp, ts, epoch_us(least(next_ts, ts + INTERVAL 30 MINUTE)) AS until,
        epoch_us(ts::DATE + 1) AS midnight
    FROM temperature_points
), pieces AS (
    SELECT sensor, temp, ts::DATE AS day, least(until, midnight) - epoch_us(ts) AS held FROM holds
    UNION ALL
    SELECT sensor, temp, ts::DATE + 1, until - midnight FROM holds WHERE until > midnight
)
SELECT sensor, day, sum(held) / 1e6 AS covered_seconds,
    sum(if(temp > 26, held, 0)) / 1e6 AS hot_seconds, sum(temp * held) / sum(held) AS weighted_avg
FROM pieces
GROUP BY sensor, day
