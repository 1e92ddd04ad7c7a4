-- uses: opened_responses
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY page ORDER BY fetch_id) AS attempt
    FROM opened_responses
), answered AS (
    SELECT page, min(attempt) AS attempts, min(fetch_id) AS fetch_id,
        arg_min(len(elements), attempt) AS records
    FROM numbered
    WHERE attempt <= 3 AND elements IS NOT NULL
    GROUP BY page
)
SELECT page, coalesce(attempts, 3)::INT AS attempts, fetch_id, records::INT AS records
FROM (SELECT unnest(generate_series(1, max(page))) AS page FROM character_pages)
LEFT JOIN answered USING (page)
