-- The stored emergency records with their coordinates, and whether those are usable.
emergency AS (
    SELECT
        *,
        try_cast(trim(split_part(translate(location, '()', ''), ',', 1)) AS DOUBLE) AS latitude,
        try_cast(trim(split_part(translate(location, '()', ''), ',', 2)) AS DOUBLE) AS longitude,
        latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND (latitude <> 0 OR longitude <> 0) AS usable,
        try_cast(floor(100 * latitude) AS INTEGER) AS cell_y,
        try_cast(floor(100 * longitude) AS INTEGER) AS cell_x
    FROM emergency_data
)
