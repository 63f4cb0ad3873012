-- uses: vehicle, track, emergency, openings
WITH passing AS (
    SELECT
        o.incident_id,
        t.device_id,
        o.event_time AS opened_at,
        t.event_time,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(t.latitude - o.latitude) / 2) ^ 2
            + cos(radians(o.latitude)) * cos(radians(t.latitude))
            * sin(radians(t.longitude - o.longitude) / 2) ^ 2
        ))) AS distance_m
    FROM openings o
    JOIN track t ON t.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 10 MINUTE
    WHERE o.usable AND t.device_id IS DISTINCT FROM o.device_id
)
SELECT
    incident_id, device_id, opened_at,
    min(event_time) AS first_near_at, count(*) AS near_points, min(distance_m) AS min_distance_m
FROM passing
WHERE distance_m <= 1000
GROUP BY ALL
