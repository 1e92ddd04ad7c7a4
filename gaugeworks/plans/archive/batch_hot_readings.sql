SELECT co, humidity, light, lpg, motion, smoke, temp, ts AS "timestamp", sensor
FROM sensor_readings
WHERE temp > 26 AND NOT isnan(temp)
