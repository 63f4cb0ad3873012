WITH flagged AS (
    SELECT
        *,
        event_time <= lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) + INTERVAL 10 MINUTE
            AS continues
    FROM gps_data
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id ORDER BY event_time) AS session_no FROM flagged
)
SELECT
    device_id,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    count(*) AS records,
    avg(speed) FILTER (speed BETWEEN 0 AND 250) AS mean_speed,
    max(speed) FILTER (speed BETWEEN 0 AND 250) AS max_speed
FROM numbered
GROUP BY device_id, session_no
