-- uses: vehicle
SELECT seq, device_id, event_time, speed, latitude, longitude
FROM vehicle
WHERE usable AND latitude >= 52.4862 AND longitude <= -1.8904
