-- uses: extract_pages_to_avro
SELECT * REPLACE (id::BIGINT AS id, TRY_CAST(created AS TIMESTAMPTZ) AS created)
FROM extract_pages_to_avro
WHERE regexp_full_match(created, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    AND TRY_CAST(created AS TIMESTAMPTZ) IS NOT NULL
