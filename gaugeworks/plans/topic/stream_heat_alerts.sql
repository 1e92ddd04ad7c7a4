-- uses: valid_messages
WITH changes AS (
    SELECT *
    FROM valid_messages
    WHERE is_hot OR temp <= 25
    QUALIFY is_hot
        <> lag(is_hot, 1, false) OVER (PARTITION BY sensor ORDER BY publish_time, message_id)
)
SELECT message_id, sensor, publish_time, temp, if(is_hot, 'raised', 'cleared') AS change,
    count(*) FILTER (is_hot) OVER (PARTITION BY sensor ORDER BY publish_time, message_id)
        AS alert_no
FROM changes
