SELECT
    seq, device_id, event_time, speed,
    hour(event_time)::INTEGER AS hour_of_day,
    hour_of_day IN (7, 8, 9, 17, 18, 19) AS rush_hour
FROM vehicle_data
