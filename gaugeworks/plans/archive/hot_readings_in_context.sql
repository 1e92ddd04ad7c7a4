SELECT sensor, ts, temp, date_trunc('minute', ts) AS window_start,
    avg(temp) OVER (PARTITION BY window_start) AS window_avg,
    count(*) OVER (PARTITION BY window_start) AS window_count,
    rank() OVER (PARTITION BY window_start ORDER BY temp DESC) AS heat_rank
FROM sensor_readings
WHERE ts IS NOT NULL AND isfinite(temp)
QUALIFY temp > 26
