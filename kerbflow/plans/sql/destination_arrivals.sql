-- uses: vehicle, track
SELECT
    device_id, event_time AS arrived_at, latitude, longitude, points_before,
    count(*) OVER (PARTITION BY device_id) AS points_inside
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time) - 1 AS points_before FROM track)
WHERE latitude >= 52.4862 AND longitude <= -1.8904
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_time) = 1
