-- uses: vehicle, speeds
WITH gps AS (
    SELECT * FROM gps_data WHERE speed BETWEEN 0 AND 250
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
)
SELECT
    device_id,
    count(*) AS pairs,
    avg(abs(v.speed - g.speed)) AS mean_difference,
    max(abs(v.speed - g.speed)) AS max_difference,
    count(*) FILTER (abs(v.speed - g.speed) > 10) AS far_pairs,
    sum(g.speed) / nullif(sum(v.speed), 0) AS speed_ratio,
    far_pairs > pairs / 2 AS suspect
FROM speeds v JOIN gps g USING (device_id, event_time)
GROUP BY device_id
