WITH partnered AS (
    SELECT
        device_id,
        device_id IS NOT NULL AND event_time IS NOT NULL AS keyed,
        (SELECT count(*) FROM weather_data w WHERE w.device_id = v.device_id AND w.event_time = v.event_time)
            AS weathers,
        (SELECT count(*) FROM emergency_data e WHERE e.device_id = v.device_id AND e.event_time = v.event_time)
            AS emergencies
    FROM vehicle_data v
)
SELECT
    device_id,
    count(*) AS vehicle_rows,
    count(*) FILTER (NOT keyed) AS unkeyed,
    count(*) FILTER (weathers = 0 AND emergencies > 0) AS no_weather,
    count(*) FILTER (weathers > 0 AND emergencies = 0) AS no_emergency,
    count(*) FILTER (keyed AND weathers = 0 AND emergencies = 0) AS no_partner,
    count(*) FILTER (weathers > 0 AND emergencies > 0) AS matched,
    sum(weathers * emergencies)::BIGINT AS enriched_rows
FROM partnered
GROUP BY ALL
