-- uses: arrivals
WITH ticks AS (
    SELECT device_id, event_time, count(*) AS source_rows, min(received_at) AS first_received_at
    FROM arrivals
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
delays AS (
    SELECT *, epoch_us(first_received_at) - epoch_us(event_time) AS delay, abs(delay) > 30 * 86400e6 AS clock_reset
    FROM ticks
),
offsets AS (
    SELECT device_id, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS micros
    FROM delays
    WHERE NOT clock_reset
    GROUP BY device_id
)
SELECT
    device_id, event_time, source_rows, first_received_at, clock_reset, micros / 1e6 AS offset_seconds,
    if(clock_reset, first_received_at, event_time + to_microseconds(micros)) AS corrected_time
FROM delays LEFT JOIN offsets USING (device_id)
