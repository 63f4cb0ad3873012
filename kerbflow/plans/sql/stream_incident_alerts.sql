-- uses: vehicle, first_ticks, emergency, openings
SELECT
    o.incident_id, o.incident_type, device_id, event_time AS opened_at, o.description, o.latitude, o.longitude,
    v.speed, v.make, v.fuel_type
FROM openings o LEFT JOIN vehicle_ticks v USING (device_id, event_time)
