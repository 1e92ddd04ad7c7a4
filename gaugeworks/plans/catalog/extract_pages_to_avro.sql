-- uses: extracted_records
SELECT * EXCLUDE (page, "position")
    REPLACE (coalesce(array_to_string(episodes, '|'), '') AS episodes)
FROM extracted_records
