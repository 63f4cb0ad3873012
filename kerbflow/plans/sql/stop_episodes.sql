-- uses: vehicle, speeds
WITH flagged AS (
    SELECT
        *,
        speed < 1 AND lag(speed) OVER in_order < 1
        AND event_time <= lag(event_time) OVER in_order + INTERVAL 3 MINUTE AS continues
    FROM speeds
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id ORDER BY event_time) AS run_no FROM flagged
)
SELECT
    device_id,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    count(*) AS readings,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    first(latitude ORDER BY event_time) FILTER (usable) AS latitude,
    first(longitude ORDER BY event_time) FILTER (usable) AS longitude
FROM numbered
WHERE speed < 1
GROUP BY device_id, run_no
HAVING duration_seconds >= 180
