WITH beats AS (
    SELECT * FROM emergency_data WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq DESC) = 1
)
SELECT
    device_id,
    event_time AS last_seen,
    event_time + INTERVAL 5 MINUTE AS alert_time,
    status AS last_status,
    location AS last_location
FROM beats
QUALIFY alert_time
    < coalesce(lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time), max(event_time) OVER ())
