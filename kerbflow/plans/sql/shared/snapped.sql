-- The nearest route point within 300 metres of each vehicle record that has one.
route_points AS (
    SELECT route_id, generate_subscripts(points, 1)::INTEGER AS point_no, unnest(points, recursive := true)
    FROM routes
),
snapped AS (
    SELECT
        v.seq,
        p.route_id,
        p.point_no,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(p.latitude - v.latitude) / 2) ^ 2
            + cos(radians(v.latitude)) * cos(radians(p.latitude))
            * sin(radians(p.longitude - v.longitude) / 2) ^ 2
        ))) AS distance_m
    FROM vehicle v
    JOIN route_points p ON p.latitude BETWEEN v.latitude - 0.003 AND v.latitude + 0.003
    WHERE v.usable AND p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180 AND distance_m <= 300
    QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY distance_m, p.route_id, p.point_no) = 1
)
