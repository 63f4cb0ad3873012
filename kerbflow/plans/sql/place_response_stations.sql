-- uses: emergency, openings
WITH RECURSIVE points AS (
    SELECT * FROM openings WHERE latitude BETWEEN 52 AND 53 AND longitude BETWEEN -2.5 AND -1
),
seeds AS (
    SELECT row_number() OVER (ORDER BY event_time, seq)::INTEGER AS station_no, latitude, longitude
    FROM (SELECT DISTINCT ON (latitude, longitude) * FROM points ORDER BY event_time, seq)
    QUALIFY station_no <= 8
),
-- Each step assigns the points to the sites of the step before, reports on that, and moves the sites.
steps AS (
    SELECT
        0 AS step, station_no, latitude, longitude, NULL::DOUBLE AS site_latitude, NULL::DOUBLE AS site_longitude,
        0::BIGINT AS incidents, NULL::DOUBLE AS mean_km
    FROM seeds
    UNION ALL
    SELECT
        step + 1,
        station_no,
        coalesce(avg(point_latitude) FILTER (place = 1), latitude),
        coalesce(avg(point_longitude) FILTER (place = 1), longitude),
        latitude,
        longitude,
        count(*) FILTER (place = 1),
        avg(km) FILTER (place = 1)
    FROM (
        SELECT
            s.step, s.station_no, s.latitude, s.longitude,
            p.latitude AS point_latitude, p.longitude AS point_longitude,
            2 * 6371000 * asin(least(1, sqrt(
                sin(radians(s.latitude - p.latitude) / 2) ^ 2
                + cos(radians(p.latitude)) * cos(radians(s.latitude))
                * sin(radians(s.longitude - p.longitude) / 2) ^ 2
            ))) / 1000 AS km,
            row_number() OVER (PARTITION BY p.incident_id ORDER BY km, s.station_no) AS place
        FROM steps s JOIN points p ON s.step <= 10
    )
    GROUP BY step, station_no, latitude, longitude
)
SELECT
    station_no, site_latitude AS latitude, site_longitude AS longitude, incidents,
    round(mean_km, 9) AS mean_distance_km
FROM steps
WHERE step = 11
