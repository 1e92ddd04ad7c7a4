-- uses: shared_episodes
WITH RECURSIVE ids AS (
    SELECT DISTINCT id FROM staged_characters
), reached(id, degrees, via_id) USING KEY (id) AS (
    (SELECT id, 0, NULL::BIGINT FROM ids LEFT JOIN appearances USING (id)
        GROUP BY id ORDER BY count(episode) DESC, id LIMIT 1)
    UNION ALL
    SELECT s.other_id, min(f.degrees) + 1, min(f.id)
    FROM reached f JOIN shared_episodes s ON s.id = f.id
    ANTI JOIN recurring.reached r ON r.id = s.other_id
    GROUP BY s.other_id
)
SELECT id, degrees, via_id FROM ids LEFT JOIN reached USING (id)
