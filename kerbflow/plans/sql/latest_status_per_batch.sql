-- uses: vehicle, enriched
WITH newest AS (
    SELECT
        *,
        time_bucket(INTERVAL 2 MINUTE, completed_at) AS batch_start,
        count(*) OVER (PARTITION BY batch_start) AS row_count
    FROM enriched
    QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY event_time DESC, seqs DESC) = 1
)
SELECT
    batch_start,
    row_count,
    coalesce(date_diff('minute', lag(batch_start) OVER (ORDER BY batch_start), batch_start) // 2 - 1, 0)
        AS empty_batches_before,
    device_id, event_time, latitude, longitude, speed, weather_condition, temperature, emergency, emergency_status
FROM newest
