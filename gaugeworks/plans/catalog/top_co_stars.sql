-- uses: shared_episodes
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY shared DESC, other_id))::INT AS place,
    other_id, shared
FROM shared_episodes
QUALIFY place <= 3
