-- uses: vehicle
SELECT
    device_id, seq, event_time, latitude, longitude, speed, direction,
    row_number() OVER (ORDER BY event_time DESC, seq DESC) = 1 AS newest_overall
FROM vehicle
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, seq DESC) = 1
