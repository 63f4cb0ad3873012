-- Of each stream, the first record for every device and event time.
vehicle_ticks AS (
    SELECT * FROM vehicle WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
),
gps_ticks AS (
    SELECT * FROM gps_data WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
),
traffic_ticks AS (
    SELECT * FROM traffic_data WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
),
weather_ticks AS (
    SELECT * FROM weather_data WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
),
emergency_ticks AS (
    SELECT * FROM emergency_data WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
)
