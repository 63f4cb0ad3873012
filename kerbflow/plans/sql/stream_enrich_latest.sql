WITH readings AS (
    SELECT * FROM weather_data WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq DESC) = 1
)
SELECT
    v.seq, v.device_id, v.event_time, v.speed, w.event_time AS weather_time, w.temperature, w.weather_condition,
    (epoch_us(v.event_time) - epoch_us(w.event_time)) / 1e6 AS age_seconds
FROM vehicle_data v
ASOF LEFT JOIN readings w ON w.device_id = v.device_id AND w.event_time <= v.event_time
WHERE v.device_id IS NOT NULL AND v.event_time IS NOT NULL
