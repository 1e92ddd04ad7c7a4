-- uses: good_lines
SELECT * EXCLUDE (ts)
FROM good_lines
WHERE sensor IN (SELECT sensor FROM sensor_roster WHERE replay)
    OR NOT EXISTS (SELECT 1 FROM sensor_roster WHERE replay)
