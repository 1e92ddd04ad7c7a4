-- uses: opened_responses
SELECT date_trunc('hour', fetched_at) AS hour_start, http_status,
    CASE WHEN body IS NULL THEN 'no answer' WHEN elements IS NULL THEN 'unusable'
        WHEN len(elements) = 0 THEN 'empty' ELSE 'records' END AS outcome,
    count(*) AS responses, count(DISTINCT page) AS pages,
    coalesce(sum(len(elements)), 0)::BIGINT AS records
FROM character_pages JOIN opened_responses USING (fetch_id, page, fetched_at)
GROUP BY 1, 2, 3
