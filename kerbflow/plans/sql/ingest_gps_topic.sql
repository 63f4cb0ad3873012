-- uses: messages
SELECT id, deviceId, "timestamp", speed, direction, vehicleType
FROM messages
WHERE topic = 'gsp_data'
