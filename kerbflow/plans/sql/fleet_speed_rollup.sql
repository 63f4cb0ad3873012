WITH records AS (
    SELECT * REPLACE (nullif(lower(trim(fuel_type, ' ')), '') AS fuel_type)
    FROM vehicle_data v
    WHERE NOT EXISTS (SELECT 1 FROM vehicle_data earlier WHERE earlier.id = v.id AND earlier.seq < v.seq)
)
SELECT
    (3 - grouping(fuel_type) - grouping(make) - grouping(model))::INTEGER AS depth,
    fuel_type,
    make,
    model,
    count(*) AS readings,
    count(DISTINCT device_id) AS devices,
    avg(speed) FILTER (speed BETWEEN 0 AND 250) AS mean_speed,
    max(speed) FILTER (speed BETWEEN 0 AND 250) AS max_speed
FROM records
GROUP BY ROLLUP (fuel_type, make, model)
