-- uses: vehicle, track, weather
WITH lacking AS (
    SELECT * FROM track ANTI JOIN weather_data USING (device_id, event_time)
),
chosen AS (
    SELECT
        t.device_id, t.event_time, w.seq AS weather_seq, w.device_id AS weather_device,
        w.temperature, w.weather_condition,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(w.latitude - t.latitude) / 2) ^ 2
            + cos(radians(t.latitude)) * cos(radians(w.latitude))
            * sin(radians(w.longitude - t.longitude) / 2) ^ 2
        ))) AS distance_m
    FROM lacking t
    JOIN weather w ON w.event_time BETWEEN t.event_time - INTERVAL 2 MINUTE AND t.event_time
    WHERE w.usable AND w.device_id <> t.device_id AND distance_m <= 1000
    QUALIFY row_number() OVER (
        PARTITION BY t.device_id, t.event_time ORDER BY distance_m, w.event_time DESC, w.seq
    ) = 1
)
SELECT * FROM (SELECT device_id, event_time FROM lacking) LEFT JOIN chosen USING (device_id, event_time)
