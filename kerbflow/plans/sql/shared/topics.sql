-- The dataset and the declared fields of each topic.
topics (topic, dataset, fields) AS (
    VALUES
        ('vehicle_data', 'vehicle_data', [
            'id', 'deviceId', 'timestamp', 'location', 'speed', 'direction', 'make', 'model', 'year', 'fuelType'
        ]),
        ('gsp_data', 'gps_data', ['id', 'deviceId', 'timestamp', 'speed', 'direction', 'vehicleType']),
        ('traffic_data', 'traffic_data', ['id', 'deviceId', 'cameraId', 'location', 'timestamp', 'snapshot']),
        ('weather_data', 'weather_data', [
            'id', 'deviceId', 'location', 'timestamp', 'temperature', 'weatherCondition', 'precipitation',
            'windSpeed', 'humidity', 'airQualityIndex'
        ]),
        ('emergency_data', 'emergency_data', [
            'id', 'deviceId', 'incidentId', 'type', 'timestamp', 'location', 'status', 'description'
        ])
)
