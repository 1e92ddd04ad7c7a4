-- uses: valid_messages
WITH gaps AS (
    SELECT sensor, publish_time AS last_heard,
        lead(publish_time) OVER (PARTITION BY sensor ORDER BY publish_time) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(publish_time) OVER ())) - epoch_us(publish_time) AS micros
    FROM valid_messages
)
SELECT sensor, last_heard, resumed_at, micros // 1000 AS silent_ms
FROM gaps
WHERE micros > 1800000000
