-- Every response with the elements of its results array, which are null if it is unusable.
SELECT fetch_id, page, fetched_at,
    CASE WHEN TRY(json_type(body, '$.results')) = 'ARRAY'
        THEN TRY(json_extract(body, '$.results[*]')) END AS elements
FROM character_pages
