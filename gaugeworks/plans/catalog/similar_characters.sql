-- uses: shared_episodes
WITH parts AS (SELECT id, count(*) AS n FROM appearances GROUP BY id HAVING n >= 4)
SELECT a.id AS id_a, b.id AS id_b, shared / (a.n + b.n - shared) AS similarity
FROM shared_episodes s JOIN parts a ON s.id = a.id JOIN parts b ON s.other_id = b.id
WHERE a.id < b.id AND 10 * shared >= 7 * (a.n + b.n - shared)
