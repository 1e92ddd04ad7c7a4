-- uses: appearances
-- Every two characters that share episodes, in both orders.
SELECT a.id, b.id AS other_id, count(*) AS shared
FROM appearances a JOIN appearances b ON a.episode = b.episode AND a.id <> b.id
GROUP BY 1, 2
