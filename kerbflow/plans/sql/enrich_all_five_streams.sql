-- uses: vehicle, first_ticks
SELECT
    device_id, event_time, v.latitude, v.longitude, v.speed, g.speed AS gps_speed, g.vehicle_type, t.camera_id,
    w.temperature, w.weather_condition, w.air_quality_index,
    e.incident_type AS emergency, e.status AS emergency_status,
    list_count([v.seq, g.seq, t.seq, w.seq, e.seq])::INTEGER AS streams
FROM vehicle_ticks v
LEFT JOIN gps_ticks g USING (device_id, event_time)
LEFT JOIN traffic_ticks t USING (device_id, event_time)
LEFT JOIN weather_ticks w USING (device_id, event_time)
LEFT JOIN emergency_ticks e USING (device_id, event_time)
