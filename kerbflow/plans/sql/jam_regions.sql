-- uses: vehicle, track
WITH RECURSIVE slow AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, cell_y, cell_x,
        list(DISTINCT device_id) AS devices,
        row_number() OVER (ORDER BY window_start, cell_y, cell_x) AS slot
    FROM track
    WHERE speed BETWEEN 0 AND 250
    GROUP BY window_start, cell_y, cell_x
    HAVING count(*) FILTER (speed < 20) > count(*) / 2
),
touching AS (
    SELECT a.slot, b.slot AS other
    FROM slow a
    JOIN slow b ON b.window_start BETWEEN a.window_start - INTERVAL 10 MINUTE AND a.window_start + INTERVAL 10 MINUTE
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reach AS (
    SELECT slot, slot AS origin FROM slow
    UNION
    SELECT other, origin FROM reach JOIN touching USING (slot) WHERE origin < other
)
SELECT
    origin.window_start AS start_time,
    origin.cell_y,
    origin.cell_x,
    max(member.window_start) + INTERVAL 10 MINUTE AS end_time,
    count(*) AS slots,
    count(DISTINCT (member.cell_y, member.cell_x)) AS cells,
    list_unique(flatten(list(member.devices)))::BIGINT AS devices
FROM (SELECT slot, min(origin) AS first_slot FROM reach GROUP BY slot)
JOIN slow member USING (slot)
JOIN slow origin ON origin.slot = first_slot
GROUP BY ALL
