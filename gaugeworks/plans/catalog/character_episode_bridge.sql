SELECT id, episode_url,
    TRY_CAST(regexp_extract(episode_url, '/(\d{1,18})$', 1) AS BIGINT) AS episode_no,
    min(place)::INT AS "position", count(*) OVER (PARTITION BY episode_url) AS cast_size,
    count(*) OVER (PARTITION BY id) AS character_episodes
FROM (
    SELECT id, unnest(episode) AS episode_url, generate_subscripts(episode, 1) AS place
    FROM staged_characters)
WHERE episode_url IS NOT NULL
GROUP BY id, episode_url
