-- One row per reading and measure.
SELECT ts, unnest(['co', 'humidity', 'lpg', 'smoke', 'temp']) AS measure,
    unnest([co, humidity, lpg, smoke, temp]) AS value
FROM sensor_readings
