-- uses: good_lines
SELECT date_trunc('minute', ts) AS "timestamp", avg(temp) AS avg, count(*) AS count,
    count(*) FILTER (temp > 26 AND NOT isnan(temp)) AS hot_count
FROM good_lines
GROUP BY 1
