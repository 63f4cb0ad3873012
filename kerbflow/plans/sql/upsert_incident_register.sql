SELECT
    incident_id,
    first(e.incident_type ORDER BY event_time, seq) AS incident_type,
    first(e.device_id ORDER BY event_time, seq) AS device_id,
    last(e.status ORDER BY event_time, seq) AS status,
    last(e.description ORDER BY event_time, seq) AS description,
    min(event_time) FILTER (e.status = 'Active') AS opened_at,
    last(if(e.status = 'Resolved', event_time, NULL) ORDER BY event_time, seq) AS resolved_at,
    (epoch_us(resolved_at) - epoch_us(opened_at)) / 1e6 AS open_seconds,
    count(DISTINCT event_time) AS reports
FROM emergency_data e
WHERE incident_id IS NOT NULL AND event_time IS NOT NULL
    AND e.incident_type IN ('Accident', 'Fire', 'Medical') AND e.status IN ('Active', 'Resolved')
GROUP BY incident_id
