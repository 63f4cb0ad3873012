-- uses: legs
SELECT
    from_camera, to_camera, rush_hour, count(*) AS legs, count(DISTINCT device_id) AS devices,
    min(seconds) AS min_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM legs
GROUP BY ALL
