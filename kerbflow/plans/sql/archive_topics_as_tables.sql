-- uses: messages, topics
SELECT dataset, seq, id, deviceId AS device_id, "timestamp" AS event_time, received_at
FROM messages JOIN topics USING (topic)
