-- uses: messages
SELECT id, deviceId, incidentId, "type", "timestamp", status, description, latitude, longitude
FROM messages
WHERE topic = 'emergency_data'
