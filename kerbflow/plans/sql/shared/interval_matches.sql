-- Vehicle records with their device's weather readings from two minutes either side.
interval_matches AS (
    SELECT
        v.seq AS vehicle_seq, w.seq AS weather_seq, v.device_id, v.event_time, v.speed,
        w.event_time AS weather_time, w.temperature, w.weather_condition
    FROM vehicle_data v
    JOIN weather_data w ON w.device_id = v.device_id
        AND w.event_time BETWEEN v.event_time - INTERVAL 2 MINUTE AND v.event_time + INTERVAL 2 MINUTE
)
