-- uses: weather, weather_events
WITH voted AS (
    SELECT
        *,
        nullif(lower(trim(weather_condition, ' ')), '') AS condition,
        count(condition) OVER (PARTITION BY cell_y, cell_x, hour_start, condition) AS votes
    FROM weather_events
)
SELECT
    cell_y,
    cell_x,
    hour_start,
    count(*) AS readings,
    avg(temperature) FILTER (temperature BETWEEN -60 AND 60) AS mean_temperature,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity,
    avg(precipitation) FILTER (precipitation BETWEEN 0 AND 500) AS mean_precipitation,
    max(wind_speed) FILTER (wind_speed BETWEEN 0 AND 300) AS max_wind_speed,
    first(condition ORDER BY votes DESC, condition) AS main_condition
FROM voted
GROUP BY ALL
