-- uses: vehicle, track, hops
SELECT device_id, event_time, previous_time, latitude, longitude, hop_km AS distance_km, hop_speed AS implied_speed
FROM hops
WHERE hop_km > 1 AND hop_speed > 250
