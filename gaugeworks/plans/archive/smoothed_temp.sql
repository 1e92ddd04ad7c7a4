-- uses: temperature_points
-- Folding the last 201 points is enough: all earlier ones together weigh less than 1e-19.
SELECT sensor, ts, temp,
    list_reduce(list(temp) OVER (PARTITION BY sensor ORDER BY ts ROWS 200 PRECEDING),
        lambda so_far, value: 0.2::DOUBLE * value + 0.8::DOUBLE * so_far) AS smoothed
FROM temperature_points
