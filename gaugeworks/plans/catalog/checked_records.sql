-- uses: opened_responses
-- Every element of every usable response, with its first broken field.
WITH elements AS (
    SELECT fetch_id, page, unnest(elements) AS r,
        generate_subscripts(elements, 1)::INT AS "position"
    FROM opened_responses
)
SELECT *, CASE
    WHEN json_type(r) IS DISTINCT FROM 'OBJECT' THEN 'record'
    WHEN TRY_CAST(r ->> 'id' AS INT) IS NULL OR json_type(r, '$.id') NOT LIKE '%BIGINT' THEN 'id'
    WHEN json_type(r, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'name'
    WHEN json_type(r, '$.status') IS DISTINCT FROM 'VARCHAR' THEN 'status'
    WHEN json_type(r, '$.species') IS DISTINCT FROM 'VARCHAR' THEN 'species'
    WHEN json_type(r, '$.type') NOT IN ('VARCHAR', 'NULL') THEN 'type'
    WHEN json_type(r, '$.gender') IS DISTINCT FROM 'VARCHAR' THEN 'gender'
    WHEN json_type(r, ['$.origin.name', '$.origin.url']) IS DISTINCT FROM ['VARCHAR', 'VARCHAR']
        THEN 'origin'
    WHEN json_type(r, ['$.location.name', '$.location.url']) IS DISTINCT FROM ['VARCHAR', 'VARCHAR']
        THEN 'location'
    WHEN json_type(r, '$.image') IS DISTINCT FROM 'VARCHAR' THEN 'image'
    WHEN json_type(r, '$.episode') IS DISTINCT FROM 'ARRAY'
        OR NOT list_has_all(['VARCHAR'], json_type(r, '$.episode[*]')) THEN 'episode'
    WHEN json_type(r, '$.url') IS DISTINCT FROM 'VARCHAR' THEN 'url'
    WHEN json_type(r, '$.created') IS DISTINCT FROM 'VARCHAR' THEN 'created' END AS bad_field
FROM elements
