-- Each track point with the hop that led to it; a device's first point has none.
numbered_track AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time) AS point_no FROM track
),
hops AS (
    SELECT
        b.*,
        a.event_time AS previous_time,
        a.latitude AS previous_latitude,
        a.longitude AS previous_longitude,
        (epoch_us(b.event_time) - epoch_us(a.event_time)) / 1e6 AS gap_seconds,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        ))) / 1000 AS hop_km,
        hop_km / (gap_seconds / 3600) AS hop_speed
    FROM numbered_track b
    LEFT JOIN numbered_track a ON a.device_id = b.device_id AND a.point_no = b.point_no - 1
)
