-- uses: vehicle, track
WITH changes AS (
    SELECT *, latitude >= 52.4862 AND longitude <= -1.8904 AS inside
    FROM track
    QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY device_id ORDER BY event_time)
)
SELECT
    device_id,
    event_time,
    if(inside, 'enter', 'leave') AS crossing,
    latitude,
    longitude,
    if(inside, NULL, epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order)) / 1e6 AS inside_seconds
FROM changes
WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
