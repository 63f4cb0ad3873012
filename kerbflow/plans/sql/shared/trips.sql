-- Tracks cut at pauses of more than ten minutes.
trip_points AS (
    SELECT
        *,
        sum(if(gap_seconds <= 600, 0, 1)) OVER (PARTITION BY device_id ORDER BY event_time)::INTEGER AS trip_no
    FROM hops
),
trips AS (
    SELECT
        device_id,
        trip_no,
        min(event_time) AS start_time,
        max(event_time) AS end_time,
        first(latitude ORDER BY event_time) AS start_latitude,
        first(longitude ORDER BY event_time) AS start_longitude,
        last(latitude ORDER BY event_time) AS end_latitude,
        last(longitude ORDER BY event_time) AS end_longitude,
        count(*) AS points,
        (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds,
        sum(if(gap_seconds <= 600 AND NOT (hop_km > 1 AND hop_speed > 250), hop_km, 0)) AS distance_km,
        max(speed) FILTER (speed BETWEEN 0 AND 250) AS max_speed
    FROM trip_points
    GROUP BY ALL
)
