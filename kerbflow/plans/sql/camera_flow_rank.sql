-- uses: legs
WITH RECURSIVE cameras AS (
    SELECT
        camera_id,
        (SELECT count(*) FROM legs WHERE to_camera = camera_id) AS legs_in,
        (SELECT count(*) FROM legs WHERE from_camera = camera_id) AS legs_out,
        count(*) OVER () AS total
    FROM (SELECT from_camera AS camera_id FROM legs UNION SELECT to_camera FROM legs)
),
shares AS (
    SELECT
        a.camera_id AS source,
        b.camera_id AS target,
        a.total,
        if(a.legs_out = 0, 1 / a.total, count(legs.seconds) / a.legs_out) AS share
    FROM cameras a
    JOIN cameras b USING (total)
    LEFT JOIN legs ON from_camera = a.camera_id AND to_camera = b.camera_id
    GROUP BY source, target, a.total, a.legs_out
),
scores AS (
    SELECT 0 AS iteration, camera_id, 1 / total AS score FROM cameras
    UNION ALL
    SELECT iteration + 1, target, 0.15::DOUBLE / total + 0.85 * sum(score * share)
    FROM scores JOIN shares ON source = camera_id
    WHERE iteration < 20
    GROUP BY iteration, target, total
)
SELECT camera_id, legs_in, legs_out, score FROM cameras JOIN scores USING (camera_id) WHERE iteration = 20
