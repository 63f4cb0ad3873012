-- uses: messages, enriched_messages
SELECT
    date_trunc('hour', "timestamp")::TIMESTAMP AS hour_start,
    weatherCondition,
    count(*) AS row_count,
    count(DISTINCT deviceId) AS devices,
    avg(speed) FILTER (speed BETWEEN 0 AND 250) AS mean_speed,
    avg(temperature) FILTER (temperature BETWEEN -60 AND 60) AS mean_temperature,
    count(*) FILTER (emergencyStatus = 'Active') AS active_rows
FROM enriched_messages
WHERE same_device
GROUP BY ALL
