-- uses: vehicle, track
WITH points AS (
    SELECT *, quantile_cont(speed, 0.85::DOUBLE) OVER (PARTITION BY cell_y, cell_x) AS free_flow
    FROM track
    WHERE speed BETWEEN 0 AND 250
)
SELECT
    cell_y,
    cell_x,
    date_trunc('hour', event_time)::TIMESTAMP AS hour_start,
    count(*) AS readings,
    count(DISTINCT device_id) AS devices,
    avg(speed) AS mean_speed,
    min(free_flow) AS free_speed,
    avg(speed) / nullif(min(free_flow), 0) AS speed_ratio
FROM points
GROUP BY ALL
