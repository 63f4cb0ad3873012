-- uses: vehicle, first_ticks
SELECT
    coalesce(nullif(lower(trim(w.weather_condition, ' ')), ''), 'unknown') AS weather_condition,
    hour(event_time) IN (7, 8, 9, 17, 18, 19) AS rush_hour,
    count(*) AS readings,
    count(DISTINCT device_id) AS devices,
    avg(speed) AS mean_speed,
    median(speed) AS median_speed,
    avg((speed < 1)::INTEGER) AS stopped_share
FROM vehicle_ticks JOIN weather_ticks w USING (device_id, event_time)
WHERE speed BETWEEN 0 AND 250
GROUP BY ALL
