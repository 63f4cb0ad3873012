WITH with_weather AS (
    SELECT
        v.seq, v.device_id, v.event_time, v.speed, w.event_time AS weather_time, w.temperature, w.weather_condition
    FROM vehicle_data v
    LEFT JOIN weather_data w
        ON w.device_id = v.device_id AND w.event_time BETWEEN v.event_time - INTERVAL 10 MINUTE AND v.event_time
    QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY w.event_time DESC, w.seq DESC) = 1
)
SELECT v.*, e.event_time AS emergency_time, e.incident_type AS emergency, e.status AS emergency_status
FROM with_weather v
LEFT JOIN emergency_data e
    ON e.device_id = v.device_id AND e.event_time BETWEEN v.event_time - INTERVAL 10 MINUTE AND v.event_time
QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY e.event_time DESC, e.seq DESC) = 1
