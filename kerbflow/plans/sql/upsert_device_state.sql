-- uses: vehicle
SELECT
    device_id,
    v.event_time AS vehicle_time, v.latitude, v.longitude, v.speed,
    w.event_time AS weather_time, w.temperature, w.weather_condition,
    e.event_time AS emergency_time, e.incident_type AS emergency, e.status AS emergency_status
FROM (
    SELECT * FROM vehicle WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, seq DESC) = 1
) v
FULL JOIN (
    SELECT * FROM weather_data WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, seq DESC) = 1
) w USING (device_id)
FULL JOIN (
    SELECT * FROM emergency_data WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, seq DESC) = 1
) e USING (device_id)
