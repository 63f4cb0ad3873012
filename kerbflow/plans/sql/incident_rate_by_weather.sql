-- uses: emergency, openings
WITH reported AS (
    SELECT t.*, coalesce(nullif(lower(trim(w.weather_condition, ' ')), ''), 'unknown') AS weather_condition
    FROM (
        SELECT DISTINCT device_id, event_time FROM emergency_data
        WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    ) t
    LEFT JOIN weather_data w
        ON w.device_id = t.device_id AND w.event_time BETWEEN t.event_time - INTERVAL 10 MINUTE AND t.event_time
    QUALIFY row_number() OVER (PARTITION BY t.device_id, t.event_time ORDER BY w.event_time DESC, w.seq DESC) = 1
)
SELECT
    weather_condition,
    count(DISTINCT (device_id, event_time)) AS ticks,
    count(incident_id) AS incidents,
    count(*) FILTER (incident_type = 'Accident') AS accidents,
    1000 * incidents / ticks AS incidents_per_1000
FROM reported LEFT JOIN openings USING (device_id, event_time)
GROUP BY weather_condition
