-- uses: vehicle, snapped
SELECT seq, device_id, route_id, point_no, distance_m
FROM vehicle LEFT JOIN snapped USING (seq)
WHERE usable
