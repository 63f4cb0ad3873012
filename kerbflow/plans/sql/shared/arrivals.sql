-- The rows of all five stream tables.
arrivals AS (
    SELECT 'vehicle_data' AS dataset, device_id, event_time, received_at FROM vehicle_data
    UNION ALL SELECT 'gps_data', device_id, event_time, received_at FROM gps_data
    UNION ALL SELECT 'traffic_data', device_id, event_time, received_at FROM traffic_data
    UNION ALL SELECT 'weather_data', device_id, event_time, received_at FROM weather_data
    UNION ALL SELECT 'emergency_data', device_id, event_time, received_at FROM emergency_data
)
