-- uses: valid_messages
-- Each valid message as often as it was delivered.
SELECT v.* FROM valid_messages v JOIN sensor_messages USING (message_id)
