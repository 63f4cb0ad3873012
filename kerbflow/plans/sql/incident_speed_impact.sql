-- uses: vehicle, track, emergency, openings
SELECT
    o.incident_id, o.incident_type, o.event_time AS opened_at, o.cell_y, o.cell_x,
    count(t.speed) FILTER (t.event_time < o.event_time) AS readings_before,
    avg(t.speed) FILTER (t.event_time < o.event_time) AS speed_before,
    count(t.speed) FILTER (t.event_time >= o.event_time) AS readings_after,
    avg(t.speed) FILTER (t.event_time >= o.event_time) AS speed_after
FROM openings o
LEFT JOIN track t ON t.cell_y = o.cell_y AND t.cell_x = o.cell_x AND t.speed BETWEEN 0 AND 250
    AND t.event_time >= o.event_time - INTERVAL 15 MINUTE AND t.event_time < o.event_time + INTERVAL 15 MINUTE
WHERE o.usable
GROUP BY ALL
