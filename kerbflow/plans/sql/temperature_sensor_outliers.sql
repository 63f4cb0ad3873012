WITH kept AS (
    SELECT * FROM weather_data
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND temperature BETWEEN -60 AND 60
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
),
hourly AS (
    SELECT device_id, date_trunc('hour', event_time) AS hour_start, count(*) AS size, median(temperature) AS own
    FROM kept GROUP BY ALL
),
compared AS (
    SELECT *, if(count(*) OVER same_hour >= 3, own - median(own) OVER same_hour, NULL) AS deviation
    FROM hourly
    WINDOW same_hour AS (PARTITION BY hour_start)
)
SELECT
    device_id,
    sum(size)::BIGINT AS readings,
    count(deviation) AS hours_compared,
    round(median(deviation), 6) AS bias,
    coalesce(abs(bias) > 5, false) AS suspect
FROM compared
GROUP BY device_id
