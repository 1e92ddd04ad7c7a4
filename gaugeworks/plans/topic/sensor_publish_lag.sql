-- uses: valid_messages
WITH lags AS (
    SELECT sensor, epoch_us(publish_time) // 1000 - epoch_ms("timestamp") AS lag,
        "timestamp" < max("timestamp") OVER (
            PARTITION BY sensor ORDER BY publish_time, message_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_out_of_order
    FROM valid_messages
)
SELECT sensor, count(*) AS messages, min(lag) AS min_lag_ms,
    list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag_ms,
    list_sort(list(lag))[(95 * count(*) + 99) // 100] AS p95_lag_ms,
    max(lag) AS max_lag_ms, count(*) FILTER (is_out_of_order) AS out_of_order
FROM lags
GROUP BY sensor
