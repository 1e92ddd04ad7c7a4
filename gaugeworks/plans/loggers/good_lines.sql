-- uses: checked_lines
-- The CSV lines that are readings, typed.
SELECT file_id, line_no, fields[2] AS sensor, millis::BIGINT AS "timestamp",
    numbers[3] AS co, numbers[4] AS humidity,
    lower(fields[5]) IN ('yes', 'true', 't', '1') AS light, numbers[6] AS lpg,
    lower(fields[7]) IN ('yes', 'true', 't', '1') AS motion,
    numbers[8] AS smoke, numbers[9] AS temp, make_timestamptz(millis::BIGINT * 1000) AS ts
FROM checked_lines
WHERE verdict = 'good'
