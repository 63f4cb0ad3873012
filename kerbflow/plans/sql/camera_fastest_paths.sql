-- uses: legs
WITH RECURSIVE edges AS (
    SELECT from_camera, to_camera, median(seconds) AS direct_seconds FROM legs GROUP BY ALL
),
best (from_camera, to_camera, fastest_seconds) USING KEY (from_camera, to_camera) AS (
    SELECT * FROM edges
    UNION ALL
    SELECT path.from_camera, edges.to_camera, min(path.fastest_seconds + direct_seconds) AS total
    FROM best path
    JOIN edges ON edges.from_camera = path.to_camera
    LEFT JOIN recurring.best known ON known.from_camera = path.from_camera AND known.to_camera = edges.to_camera
    GROUP BY path.from_camera, edges.to_camera, known.fastest_seconds
    HAVING known.fastest_seconds IS NULL OR total < known.fastest_seconds
)
SELECT * FROM best LEFT JOIN edges USING (from_camera, to_camera) WHERE from_camera <> to_camera
