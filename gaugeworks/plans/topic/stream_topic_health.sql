-- uses: checked_messages
WITH minutes AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min(publish_time)), max(publish_time), INTERVAL 1 MINUTE
    )) AS minute_start
    FROM sensor_messages
)
SELECT minute_start, coalesce(sum(deliveries), 0)::BIGINT AS deliveries,
    count(message_id) AS messages, count(*) FILTER (verdict <> 'valid') AS invalid,
    coalesce(sum(bytes), 0)::BIGINT AS payload_bytes
FROM minutes LEFT JOIN checked_messages ON minute_start = date_trunc('minute', publish_time)
GROUP BY minute_start
