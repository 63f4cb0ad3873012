-- uses: messages
SELECT
    id, device_id, event_time, location, speed, origin,
    count(*) OVER (PARTITION BY id) AS copies,
    max(received_at) OVER (PARTITION BY id) AS last_received_at
FROM (
    SELECT seq, id, device_id, event_time, location, speed, received_at, 'history' AS origin FROM vehicle_data
    UNION ALL
    SELECT seq, id, deviceId, "timestamp", location, speed, received_at, 'topic'
    FROM messages WHERE topic = 'vehicle_data'
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY origin, seq) = 1
