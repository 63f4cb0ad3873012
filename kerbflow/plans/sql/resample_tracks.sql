-- uses: vehicle, track, hops
WITH between_points AS (
    SELECT *, (epoch_us(minute_start) - epoch_us(previous_time)) / 1e6 / gap_seconds AS share
    FROM (
        SELECT *, unnest(range(date_trunc('minute', previous_time), event_time, INTERVAL 1 MINUTE)) AS minute_start
        FROM hops WHERE gap_seconds <= 300
    )
    WHERE minute_start > previous_time
)
SELECT device_id, event_time AS minute_start, latitude, longitude, false AS interpolated
FROM track
WHERE event_time = date_trunc('minute', event_time)
UNION ALL
SELECT
    device_id,
    minute_start,
    previous_latitude + share * (latitude - previous_latitude),
    previous_longitude + share * (longitude - previous_longitude),
    true
FROM between_points
