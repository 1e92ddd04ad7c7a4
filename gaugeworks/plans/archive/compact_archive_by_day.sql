SELECT ts::DATE AS day, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out,
    count(DISTINCT sensor) AS sensors, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, count(*) AS copies FROM sensor_readings WHERE ts IS NOT NULL GROUP BY ALL)
GROUP BY 1
