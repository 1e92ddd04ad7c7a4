SELECT sensor, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
    avg(co) FILTER (isfinite(co)) AS avg_co,
    avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity,
    avg(lpg) FILTER (isfinite(lpg)) AS avg_lpg,
    avg(smoke) FILTER (isfinite(smoke)) AS avg_smoke,
    avg(temp) FILTER (isfinite(temp)) AS avg_temp,
    min(temp) FILTER (isfinite(temp)) AS min_temp,
    max(temp) FILTER (isfinite(temp)) AS max_temp,
    last(temp ORDER BY ts, temp) FILTER (isfinite(temp)) AS last_temp,
    count(*) FILTER (isfinite(temp) AND temp > 26) AS hot_count,
    count(*) FILTER (light) AS light_count, count(*) FILTER (motion) AS motion_count
FROM sensor_readings
WHERE sensor IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
