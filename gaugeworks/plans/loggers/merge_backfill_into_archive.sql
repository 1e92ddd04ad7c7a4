-- uses: good_lines
WITH winners AS (
    SELECT sensor, ts, co, humidity, light, lpg, motion, smoke, temp
    FROM good_lines
    QUALIFY row_number() OVER (PARTITION BY sensor, ts ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS action FROM sensor_readings ANTI JOIN winners USING (sensor, ts)
UNION ALL
SELECT *, 'replaced' FROM winners SEMI JOIN sensor_readings USING (sensor, ts)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN sensor_readings USING (sensor, ts)
