-- uses: vehicle, enriched
SELECT
    delivery_no,
    event_time::DATE AS event_date,
    count(*) AS row_count,
    count(*) FILTER (delivery_no = arrived_in) AS rows_added,
    count(DISTINCT device_id) AS devices,
    avg(speed) FILTER (speed BETWEEN 0 AND 250) AS mean_speed,
    count(*) FILTER (emergency_status = 'Active') AS active_rows,
    max(event_time) AS last_time
FROM (
    SELECT *, 1 + (completed_at >= '2025-04-28')::INT + (completed_at >= '2025-05-04 17:30:00')::INT AS arrived_in
    FROM enriched
)
JOIN (VALUES (1), (2), (3)) AS deliveries (delivery_no) ON delivery_no >= arrived_in
GROUP BY ALL
