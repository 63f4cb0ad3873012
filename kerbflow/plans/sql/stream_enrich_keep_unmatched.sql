SELECT
    v.seq AS vehicle_seq, w.seq AS weather_seq, e.seq AS emergency_seq, device_id, event_time, v.speed,
    w.temperature, w.weather_condition, e.incident_type AS emergency, e.status AS emergency_status
FROM vehicle_data v
LEFT JOIN weather_data w USING (device_id, event_time)
LEFT JOIN emergency_data e USING (device_id, event_time)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
