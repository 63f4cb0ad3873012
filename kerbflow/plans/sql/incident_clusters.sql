-- uses: emergency, openings
WITH RECURSIVE links AS (
    SELECT a.incident_id AS source, b.incident_id AS target
    FROM (SELECT * FROM openings WHERE usable) a
    JOIN (SELECT * FROM openings WHERE usable) b
        ON b.event_time BETWEEN a.event_time - INTERVAL 10 MINUTE AND a.event_time + INTERVAL 10 MINUTE
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) <= 500
),
reach AS (
    SELECT source, target FROM links
    UNION
    SELECT reach.source, links.target FROM reach JOIN links ON links.source = reach.target
)
SELECT
    own.incident_id,
    own.event_time AS opened_at,
    first(member.incident_id ORDER BY member.event_time, member.seq) AS cluster_id,
    count(*) AS cluster_size,
    count(DISTINCT member.device_id) AS cluster_devices
FROM reach
JOIN openings own ON own.incident_id = reach.source
JOIN openings member ON member.incident_id = reach.target
GROUP BY ALL
