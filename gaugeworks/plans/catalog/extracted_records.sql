-- uses: checked_records
-- The valid records of each page's first usable response, typed.
SELECT page, "position", (r ->> 'id')::INT AS id, r ->> 'name' AS name, r ->> 'status' AS status,
    r ->> 'species' AS species, r ->> 'type' AS type, r ->> 'gender' AS gender,
    r ->> '$.origin.name' AS origin_name, r ->> '$.origin.url' AS origin_url,
    r ->> '$.location.name' AS location_name, r ->> '$.location.url' AS location_url,
    r ->> 'image' AS image, r ->> '$.episode[*]' AS episodes, r ->> 'url' AS url,
    r ->> 'created' AS created
FROM checked_records
WHERE bad_field IS NULL AND fetch_id IN (
    SELECT min(fetch_id) FROM opened_responses WHERE elements IS NOT NULL GROUP BY page)
