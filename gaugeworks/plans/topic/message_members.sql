-- uses: message_texts
-- The top-level members of each message that is one JSON object; a repeated key keeps its last.
SELECT message_id, publish_time, m.key, m.value, m.type, m.id AS place
FROM (SELECT * FROM message_texts WHERE is_object), json_each(text) m
QUALIFY row_number() OVER (PARTITION BY message_id, m.key ORDER BY m.id DESC) = 1
