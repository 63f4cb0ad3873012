-- uses: vehicle, first_ticks
SELECT
    device_id, event_time, v.latitude, v.longitude, v.speed, v.direction,
    w.temperature, w.weather_condition, e.incident_type AS emergency, e.status AS emergency_status,
    (epoch_us(greatest(v.received_at, w.received_at, e.received_at)) - epoch_us(event_time)) / 1e6
        AS delay_seconds,
    delay_seconds > 120 AS repaired
FROM vehicle_ticks v
JOIN weather_ticks w USING (device_id, event_time)
JOIN emergency_ticks e USING (device_id, event_time)
