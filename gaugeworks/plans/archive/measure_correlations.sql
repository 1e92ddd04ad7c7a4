WITH listed AS (
    SELECT sensor, ['co', 'humidity', 'lpg', 'smoke', 'temp'] AS names,
        [co, humidity, lpg, smoke, temp] AS measures, unnest(range(1, 5)) AS i
    FROM sensor_readings
    WHERE sensor IS NOT NULL
), paired AS (
    SELECT sensor, names[i] AS measure_a, names[j] AS measure_b,
        isfinite(measures[i]) AND isfinite(measures[j]) AS usable,
        if(usable, measures[i], NULL) AS a, if(usable, measures[j], NULL) AS b
    FROM (SELECT *, unnest(range(i + 1, 6)) AS j FROM listed)
)
SELECT sensor, measure_a, measure_b, count(a) AS pairs,
    if(pairs >= 3 AND min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM paired
GROUP BY 1, 2, 3
