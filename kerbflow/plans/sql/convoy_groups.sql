-- uses: vehicle, track
WITH RECURSIVE places AS (
    SELECT *, date_trunc('minute', event_time) AS minute_start
    FROM track
    QUALIFY row_number() OVER (PARTITION BY device_id, minute_start ORDER BY event_time) = 1
),
links AS (
    SELECT minute_start::DATE AS event_date, a.device_id, b.device_id AS other
    FROM places a JOIN places b USING (minute_start)
    WHERE a.device_id <> b.device_id AND 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) <= 100
    GROUP BY ALL
    HAVING count(*) >= 10
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.event_date, reach.device_id, links.other
    FROM reach JOIN links ON links.event_date = reach.event_date AND links.device_id = reach.other
)
SELECT *
FROM (SELECT event_date, device_id, count(*) AS companions FROM links GROUP BY ALL)
JOIN (SELECT event_date, device_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
    USING (event_date, device_id)
