-- The distinct pairs of character and episode.
SELECT DISTINCT *
FROM (SELECT id, unnest(episode) AS episode FROM staged_characters)
WHERE episode IS NOT NULL
