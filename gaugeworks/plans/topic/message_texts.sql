-- Each message once, with its text, which is null unless the payload is UTF-8.
SELECT message_id, publish_time, count(*) AS deliveries, octet_length(payload) AS bytes,
    if(encode(lenient) = payload, lenient, NULL) AS text,
    json_type(if(json_valid(text), text, 'null')) = 'OBJECT' AS is_object
FROM (SELECT *, decode(payload, 'replace') AS lenient FROM sensor_messages)
GROUP BY message_id, publish_time, payload, lenient
