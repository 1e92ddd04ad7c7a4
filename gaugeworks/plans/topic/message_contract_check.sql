-- uses: checked_messages
SELECT message_id, deliveries, verdict FROM checked_messages
