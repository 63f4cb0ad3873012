SELECT
    'vehicle_data' AS topic, id AS msg_key, 10 AS field_count, device_id AS deviceId, event_time AS "timestamp",
    location
FROM vehicle_data
UNION ALL SELECT 'gsp_data', id, 6, device_id, event_time, NULL FROM gps_data
UNION ALL SELECT 'traffic_data', id, 6, device_id, event_time, location FROM traffic_data
UNION ALL SELECT 'weather_data', id, 10, device_id, event_time, location FROM weather_data
UNION ALL SELECT 'emergency_data', id, 8, device_id, event_time, location FROM emergency_data
