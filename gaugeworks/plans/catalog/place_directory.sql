WITH mentions AS (
    SELECT id, origin.url AS url, origin.name AS name, true AS native, location.url AS other
    FROM staged_characters
    UNION ALL
    SELECT id, location.url, location.name, false, origin.url FROM staged_characters
), names AS (
    SELECT url, name FROM mentions WHERE name IS NOT NULL
    GROUP BY url, name
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, name) = 1
), destinations AS (
    SELECT url, other AS top_destination FROM mentions WHERE native AND other NOT IN ('', url)
    GROUP BY url, other
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY count(DISTINCT id) DESC, other) = 1
)
SELECT url, names.name, count(DISTINCT id) FILTER (native) AS natives,
    count(DISTINCT id) FILTER (NOT native) AS residents,
    count(DISTINCT id) FILTER (other = url) AS stayed, top_destination
FROM mentions LEFT JOIN names USING (url) LEFT JOIN destinations USING (url)
WHERE url <> ''
GROUP BY url, names.name, top_destination
