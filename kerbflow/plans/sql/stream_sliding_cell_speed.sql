-- uses: vehicle
SELECT
    time_bucket(INTERVAL 2 MINUTE, event_time) - to_minutes(minutes_back) AS window_start,
    cell_y,
    cell_x,
    count(*) AS readings,
    avg(speed) AS mean_speed,
    max(speed) AS max_speed,
    count(*) FILTER (speed < 20) AS slow_readings
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS minutes_back FROM vehicle)
WHERE event_time IS NOT NULL AND usable AND speed BETWEEN 0 AND 250
GROUP BY ALL
