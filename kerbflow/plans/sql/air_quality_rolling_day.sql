-- uses: weather, weather_events
WITH hourly AS (
    SELECT
        cell_y, cell_x, hour_start,
        count(*) AS readings, avg(air_quality_index) AS hour_mean, max(air_quality_index) AS hour_peak
    FROM weather_events
    WHERE air_quality_index BETWEEN 0 AND 500
    GROUP BY ALL
)
SELECT
    h.* EXCLUDE (hour_peak),
    count(*)::INTEGER AS hours_covered, avg(d.hour_mean) AS day_mean, max(d.hour_peak) AS day_peak
FROM hourly h
JOIN hourly d ON d.cell_y = h.cell_y AND d.cell_x = h.cell_x
    AND d.hour_start BETWEEN h.hour_start - INTERVAL 23 HOUR AND h.hour_start
GROUP BY ALL
