-- Every combination of a device's vehicle, weather and emergency records of one instant.
enriched AS (
    SELECT
        device_id, event_time, v.latitude, v.longitude, v.speed, v.direction,
        w.temperature, w.weather_condition, e.incident_type AS emergency, e.status AS emergency_status,
        greatest(v.received_at, w.received_at, e.received_at) AS completed_at,
        [v.seq, w.seq, e.seq] AS seqs
    FROM vehicle v
    JOIN weather_data w USING (device_id, event_time)
    JOIN emergency_data e USING (device_id, event_time)
)
