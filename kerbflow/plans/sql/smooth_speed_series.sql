-- uses: vehicle, speeds
WITH RECURSIVE gaps AS (
    SELECT
        device_id, event_time, speed,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order)) / 1e6 AS gap,
        row_number() OVER in_order AS row_no
    FROM speeds
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
),
smoothed AS (
    SELECT *, speed AS smoothed_speed FROM gaps WHERE gap IS NULL OR gap > 600
    UNION ALL
    SELECT n.*, exp(-n.gap / 180) * s.smoothed_speed + (1 - exp(-n.gap / 180)) * n.speed
    FROM smoothed s JOIN gaps n ON n.device_id = s.device_id AND n.row_no = s.row_no + 1 AND n.gap <= 600
)
SELECT device_id, event_time, speed, smoothed_speed FROM smoothed
