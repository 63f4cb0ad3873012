-- uses: vehicle, track, hops, trips
SELECT
    floor(20 * start_latitude)::INTEGER AS from_y,
    floor(20 * start_longitude)::INTEGER AS from_x,
    floor(20 * end_latitude)::INTEGER AS to_y,
    floor(20 * end_longitude)::INTEGER AS to_x,
    hour(start_time) IN (7, 8, 9, 17, 18, 19) AS rush_hour,
    count(*) AS trips,
    count(DISTINCT device_id) AS devices,
    median(duration_seconds) AS median_seconds
FROM trips
WHERE points > 1
GROUP BY ALL
