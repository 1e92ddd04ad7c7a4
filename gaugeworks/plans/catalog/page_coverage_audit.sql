-- uses: opened_responses
SELECT page, 'https://catalog.example/api/character?page=' || page AS url,
    count(fetch_id) AS responses, count(elements) AS usable,
    (arg_min(len(elements), fetch_id) FILTER (elements IS NOT NULL))::INT AS records,
    CASE WHEN responses = 0 THEN 'missing' WHEN usable = 0 THEN 'failed'
        WHEN records = 0 THEN 'empty' ELSE 'ok' END AS state
FROM (SELECT unnest(generate_series(1, max(page))) AS page FROM character_pages)
LEFT JOIN opened_responses USING (page)
GROUP BY page
