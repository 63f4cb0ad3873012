-- uses: messages
SELECT id, deviceId, cameraId, "timestamp", "snapshot", latitude, longitude
FROM messages
WHERE topic = 'traffic_data'
