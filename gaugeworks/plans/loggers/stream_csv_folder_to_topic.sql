-- uses: good_lines
SELECT file_id, count(ts) AS published, count(*) FILTER (line_no <> 1 AND ts IS NULL) AS rejected,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_csv_lines LEFT JOIN good_lines USING (file_id, line_no)
GROUP BY file_id
