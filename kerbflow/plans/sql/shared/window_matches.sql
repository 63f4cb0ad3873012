-- A device's vehicle, weather and emergency records of the same two minutes, in all combinations.
window_matches AS (
    SELECT
        v.seq AS vehicle_seq, w.seq AS weather_seq, e.seq AS emergency_seq, v.device_id, v.window_start,
        v.event_time, v.speed, w.temperature, w.weather_condition,
        e.incident_type AS emergency, e.status AS emergency_status
    FROM (SELECT *, time_bucket(INTERVAL 2 MINUTE, event_time) AS window_start FROM vehicle_data) v
    JOIN weather_data w
        ON w.device_id = v.device_id AND time_bucket(INTERVAL 2 MINUTE, w.event_time) = v.window_start
    JOIN emergency_data e
        ON e.device_id = v.device_id AND time_bucket(INTERVAL 2 MINUTE, e.event_time) = v.window_start
)
