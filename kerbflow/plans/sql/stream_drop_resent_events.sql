SELECT DISTINCT id, device_id, event_time, speed, direction, vehicle_type
FROM gps_data
WHERE id IS NOT NULL AND event_time IS NOT NULL
