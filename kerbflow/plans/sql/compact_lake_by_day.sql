WITH records AS (
    SELECT * EXCLUDE (seq, received_at), count(*) AS copies, min(received_at) AS first_received_at
    FROM vehicle_data
    GROUP BY ALL
)
SELECT
    event_time::DATE AS event_date,
    count(*) AS records,
    sum(copies)::BIGINT AS source_rows,
    count(DISTINCT device_id) AS devices,
    count(*) FILTER (first_received_at::DATE > event_time::DATE) AS late_records
FROM records
GROUP BY ALL
