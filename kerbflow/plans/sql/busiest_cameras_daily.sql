WITH sightings AS (
    SELECT DISTINCT camera_id, device_id, event_time, event_time::DATE AS event_date
    FROM traffic_data
    WHERE camera_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
),
days AS (
    SELECT event_date, camera_id, count(DISTINCT device_id) AS devices, count(*) AS sightings
    FROM sightings GROUP BY ALL
),
peaks AS (
    SELECT event_date, camera_id, hour(event_time)::INTEGER AS peak_hour, count(DISTINCT device_id) AS seen
    FROM sightings
    GROUP BY event_date, camera_id, peak_hour
    QUALIFY row_number() OVER (PARTITION BY event_date, camera_id ORDER BY seen DESC, peak_hour) = 1
)
SELECT
    event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY devices DESC, sightings DESC, camera_id)::INTEGER
        AS day_rank,
    camera_id, devices, sightings, peak_hour
FROM days JOIN peaks USING (event_date, camera_id)
QUALIFY day_rank <= 5
