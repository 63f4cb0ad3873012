-- Each device's usable positions, one for each event time.
track AS (
    SELECT * FROM vehicle
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND usable
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY seq) = 1
)
