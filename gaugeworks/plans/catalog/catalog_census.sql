SELECT concat_ws(',', if(grouping(status) = 0, 'status', NULL),
        if(grouping(species) = 0, 'species', NULL),
        if(grouping(gender) = 0, 'gender', NULL)) AS grouped_by,
    status, species, gender, count(*) AS records, count(DISTINCT id) AS characters,
    avg(len(episode)) AS avg_episodes
FROM staged_characters
GROUP BY CUBE (status, species, gender)
HAVING count(*) > 0
