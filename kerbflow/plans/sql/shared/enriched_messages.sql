-- Every combination of a vehicle, a weather and an emergency message of one instant.
enriched_messages AS (
    SELECT
        v.deviceId, v.timestamp, v.latitude, v.longitude, v.speed, v.direction,
        w.temperature, w.weatherCondition, e.type AS emergency, e.status AS emergencyStatus,
        v.deviceId = w.deviceId AND v.deviceId = e.deviceId AS same_device,
        greatest(v.received_at, w.received_at, e.received_at) AS completed_at
    FROM messages v
    JOIN messages w ON w.timestamp = v.timestamp
    JOIN messages e ON e.timestamp = v.timestamp
    WHERE v.topic = 'vehicle_data' AND w.topic = 'weather_data' AND e.topic = 'emergency_data'
)
