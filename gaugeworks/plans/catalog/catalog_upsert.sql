-- uses: staged_records, extracted_records
WITH winners AS (
    SELECT * EXCLUDE (page, "position") REPLACE (id::BIGINT AS id)
    FROM extracted_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page DESC, "position" DESC) = 1
), sameness AS (
    SELECT id, bool_and(w IS NOT DISTINCT FROM s) AS same
    FROM winners w JOIN staged_records s USING (id)
    GROUP BY id
), merged AS (
    SELECT w.*, CASE WHEN same THEN 'unchanged' WHEN NOT same THEN 'updated'
        ELSE 'inserted' END AS action
    FROM winners w LEFT JOIN sameness USING (id)
    UNION ALL
    SELECT *, 'kept' FROM staged_records ANTI JOIN winners USING (id)
)
SELECT * REPLACE (coalesce(array_to_string(episodes, '|'), '') AS episodes) FROM merged
