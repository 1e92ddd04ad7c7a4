-- uses: shared_episodes
WITH RECURSIVE labels(id, component_id) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM staged_characters
    UNION ALL
    SELECT s.other_id, min(l.component_id)
    FROM labels l JOIN shared_episodes s ON s.id = l.id JOIN recurring.labels r ON r.id = s.other_id
    WHERE l.component_id < r.component_id
    GROUP BY s.other_id
), worlds AS (
    SELECT component_id, count(DISTINCT id) AS characters, count(DISTINCT episode) AS episodes
    FROM labels LEFT JOIN appearances USING (id)
    GROUP BY component_id
)
SELECT id, component_id, characters, episodes FROM labels JOIN worlds USING (component_id)
