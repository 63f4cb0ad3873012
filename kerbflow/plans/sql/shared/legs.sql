-- Consecutive sightings of a device at different cameras, at most half an hour apart.
sightings AS (
    SELECT * FROM traffic_data
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND camera_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
),
legs AS (
    SELECT
        device_id,
        camera_id AS from_camera,
        lead(camera_id) OVER in_order AS to_camera,
        hour(event_time) IN (7, 8, 9, 17, 18, 19) AS rush_hour,
        (epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time)) / 1e6 AS seconds
    FROM sightings
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
    QUALIFY from_camera <> to_camera AND seconds <= 1800
)
