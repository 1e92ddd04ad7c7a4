-- uses: temperature_points
SELECT sensor, ts, temp, count(*) OVER baseline AS baseline_points,
    avg(temp) OVER baseline AS baseline_avg, if(temp > baseline_avg, 'up', 'down') AS direction
FROM temperature_points
WINDOW baseline AS (
    PARTITION BY sensor ORDER BY epoch_us(ts) RANGE BETWEEN 7200000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_points >= 5
    AND abs(temp - baseline_avg) > 0.24 + 4 * stddev_samp(temp) OVER baseline
