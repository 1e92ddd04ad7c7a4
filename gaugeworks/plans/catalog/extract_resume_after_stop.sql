-- uses: checked_records
WITH chosen AS (
    SELECT page, if(fetched_at < TIMESTAMPTZ '2025-03-31 03:00:00+00', 1, 2) AS finished_in,
        fetch_id
    FROM opened_responses
    WHERE elements IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY finished_in, fetch_id) = 1
)
SELECT page, finished_in, fetch_id, count("position") - count(bad_field) AS written,
    count(bad_field) AS rejected
FROM (SELECT DISTINCT page FROM character_pages)
LEFT JOIN chosen USING (page)
LEFT JOIN checked_records USING (page, fetch_id)
GROUP BY 1, 2, 3
