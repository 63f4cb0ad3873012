SELECT
    device_id,
    event_time::DATE AS event_date,
    count(*) FILTER (dataset = 'vehicle') AS vehicle_rows,
    count(*) FILTER (dataset = 'gps') AS gps_rows,
    count(*) FILTER (dataset = 'traffic') AS traffic_rows,
    count(*) FILTER (dataset = 'weather') AS weather_rows,
    count(*) FILTER (dataset = 'emergency') AS emergency_rows,
    count(*) FILTER (status = 'Active') AS active_rows,
    count(DISTINCT camera_id) AS cameras,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM (
    SELECT 'vehicle' AS dataset, * FROM vehicle_data
    UNION ALL BY NAME SELECT 'gps' AS dataset, * FROM gps_data
    UNION ALL BY NAME SELECT 'traffic' AS dataset, * FROM traffic_data
    UNION ALL BY NAME SELECT 'weather' AS dataset, * FROM weather_data
    UNION ALL BY NAME SELECT 'emergency' AS dataset, * FROM emergency_data
)
GROUP BY ALL
