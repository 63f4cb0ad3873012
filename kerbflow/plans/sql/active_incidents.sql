-- uses: emergency
SELECT seq, id, device_id, incident_id, incident_type, event_time, latitude, longitude, description
FROM emergency
WHERE status = 'Active' AND incident_type IS DISTINCT FROM 'None'
