-- Each device's plausible speeds, one for each event time.
speeds AS (
    SELECT * FROM vehicle
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 0 AND 250
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
)
