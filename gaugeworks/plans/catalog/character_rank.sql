-- uses: appearances
WITH RECURSIVE sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS episodes, count(DISTINCT id) OVER () AS n
    FROM appearances
), scores(step, id, episodes, score) AS (
    SELECT DISTINCT 0, id, episodes, 1 / n FROM sized
    UNION ALL
    SELECT step + 1, id, episodes, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(passed_on)
    FROM sized JOIN (
        SELECT step, episode, avg(score / episodes) AS passed_on
        FROM scores JOIN appearances USING (id)
        WHERE step < 10
        GROUP BY step, episode) USING (episode)
    GROUP BY step, id, episodes, n
)
SELECT id, episodes, score FROM scores WHERE step = 10
