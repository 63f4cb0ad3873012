-- uses: messages
SELECT id, deviceId, "timestamp", speed, direction, make, model, "year", fuelType, latitude, longitude
FROM messages
WHERE topic = 'vehicle_data'
