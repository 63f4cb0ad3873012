-- uses: messages
SELECT id, deviceId, "timestamp", temperature, weatherCondition, precipitation, windSpeed, humidity,
    airQualityIndex, latitude, longitude
FROM messages
WHERE topic = 'weather_data'
