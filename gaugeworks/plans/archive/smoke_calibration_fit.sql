SELECT sensor, count(*) AS readings, regr_slope(smoke, co) AS slope,
    regr_intercept(smoke, co) AS intercept, regr_r2(smoke, co) AS r_squared
FROM sensor_readings
WHERE sensor IS NOT NULL AND isfinite(co) AND isfinite(smoke)
GROUP BY sensor
HAVING readings >= 10 AND count(DISTINCT co) > 1 AND count(DISTINCT smoke) > 1
