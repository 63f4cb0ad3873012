-- uses: vehicle, track, snapped
WITH per_device AS (
    SELECT
        route_id, hour(event_time)::INTEGER AS hour_of_day, device_id,
        count(*) AS points, avg(speed) AS own_mean, max(speed) AS own_max
    FROM track JOIN snapped USING (seq)
    WHERE speed BETWEEN 0 AND 250
    GROUP BY ALL
)
SELECT
    route_id, hour_of_day, sum(points)::BIGINT AS readings, count(*) AS devices,
    avg(own_mean) AS mean_speed, max(own_max) AS max_speed
FROM per_device
GROUP BY ALL
