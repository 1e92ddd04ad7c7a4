-- uses: temperature_points
WITH grid AS (
    SELECT *, unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, ts), ts + INTERVAL 30 MINUTE, INTERVAL 5 MINUTE)) AS grid_ts
    FROM temperature_points
)
SELECT sensor, grid_ts, temp, false AS interpolated FROM grid WHERE grid_ts = ts
UNION ALL
SELECT sensor, grid_ts,
    temp + (next_temp - temp) * (epoch_us(grid_ts) - epoch_us(ts))
        / (epoch_us(next_ts) - epoch_us(ts)),
    true
FROM grid
WHERE ts < grid_ts AND grid_ts < next_ts AND next_ts <= ts + INTERVAL 30 MINUTE
